WITH halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
)
SELECT fragment_name || '_' || sibling AS missing_fragment, vin, ts,
       stored_at + INTERVAL 10 MINUTE AS due_at
FROM halves h ANTI JOIN halves p
  ON p.column_group = h.sibling AND p.fragment_name = h.fragment_name
 AND p.vin = h.vin AND p.ts = h.ts
 AND abs(epoch_us(p.stored_at) - epoch_us(h.stored_at)) <= 600000000

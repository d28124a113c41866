WITH halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
),
folded AS (
    SELECT *, translate(rtrim(vin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS plain_vin
    FROM halves
)
SELECT fragment_name, vin, ts, fragment_name || '_' || sibling AS missing_fragment
FROM folded h ANTI JOIN folded p
  ON p.column_group = h.sibling AND p.fragment_name = h.fragment_name
 AND p.plain_vin = h.plain_vin AND p.ts = h.ts

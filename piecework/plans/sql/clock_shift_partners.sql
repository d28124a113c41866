WITH halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
),
orphans AS (
    SELECT h.*, h.fragment_name || '_' || h.sibling AS missing_fragment
    FROM halves h ANTI JOIN halves p
      ON p.column_group = h.sibling AND p.fragment_name = h.fragment_name
     AND p.vin = h.vin AND p.ts = h.ts
)
SELECT fragment_name, vin, d.ts AS diagnostic_ts, o.ts AS operational_ts,
       epoch_us(d.ts) - epoch_us(o.ts) AS shift_micros
FROM (SELECT DISTINCT fragment_name, vin, ts FROM orphans WHERE column_group = 'Diagnostic') d
JOIN (SELECT DISTINCT fragment_name, vin, ts FROM orphans WHERE column_group = 'Operational') o
USING (fragment_name, vin)
WHERE abs(shift_micros) <= 1000000
QUALIFY row_number() OVER (
    PARTITION BY fragment_name, vin, d.ts ORDER BY abs(shift_micros), o.ts
) = 1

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
),
cleaned AS (
    SELECT *, translate(trim(vin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS clean_vin
    FROM orphans
)
SELECT DISTINCT missing_fragment, vin, ts, CASE
    WHEN sibling = 'Operational' AND EXISTS (
        FROM deleted_records d WHERE (d.fragment_name, d.vin, d.ts) = (o.fragment_name, o.vin, o.ts)
    ) THEN 'deleted'
    WHEN EXISTS (
        FROM cleaned p WHERE (p.column_group, p.vin, p.ts) = (o.sibling, o.vin, o.ts)
    ) THEN 'misplaced'
    WHEN EXISTS (
        FROM cleaned p WHERE (p.column_group, p.clean_vin, p.ts) = (o.sibling, o.clean_vin, o.ts)
    ) THEN 'misspelt'
    WHEN EXISTS (
        FROM cleaned p
        WHERE (p.column_group, p.fragment_name, p.vin) = (o.sibling, o.fragment_name, o.vin)
          AND abs(epoch_us(p.ts) - epoch_us(o.ts)) <= 1000000
    ) THEN 'clock_shift'
    ELSE 'unexplained'
END AS cause
FROM cleaned o

WITH halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
),
seen AS (
    SELECT 1 AS audit, * FROM halves WHERE stored_at < TIMESTAMP '2025-03-17'
    UNION ALL
    SELECT 2, * FROM halves WHERE stored_at < TIMESTAMP '2025-03-24'
),
orphans AS (
    SELECT h.*, h.fragment_name || '_' || h.sibling AS missing_fragment
    FROM seen h ANTI JOIN seen p
      ON p.column_group = h.sibling AND p.fragment_name = h.fragment_name
     AND p.vin = h.vin AND p.ts = h.ts AND p.audit = h.audit
)
SELECT missing_fragment, vin, ts,
       CASE WHEN max(audit) = 1 THEN 'healed' WHEN min(audit) = 2 THEN 'new' ELSE 'open' END
           AS orphan_status
FROM orphans GROUP BY ALL

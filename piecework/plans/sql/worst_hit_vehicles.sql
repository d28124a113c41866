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
SELECT missing_fragment,
       row_number() OVER (PARTITION BY missing_fragment ORDER BY count(*) DESC, vin)::INT
           AS loss_rank,
       vin, count(*) AS error_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM orphans GROUP BY missing_fragment, vin
QUALIFY loss_rank <= 10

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
losses AS (
    SELECT missing_fragment AS piece, count(*) AS n FROM orphans GROUP BY ALL
)
SELECT coalesce(string_agg(piece || ' = ' || n || ' records', '; ' ORDER BY piece),
                'No missing records') AS missing_location
FROM losses

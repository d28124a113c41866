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
SELECT fragment_name, vin, ts, 'Missing ' || sibling || ' Record' AS error_type, missing_fragment,
       if(sibling = 'Operational', 'Speed, FuelLevel, Location', 'EngineTemp') AS missing_column,
       column_group || ' record exists, but matching ' || sibling || ' record is missing.'
           AS description
FROM orphans

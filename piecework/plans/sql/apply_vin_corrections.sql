WITH RECURSIVE ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
),
kept AS (
    SELECT old_vin, new_vin FROM vin_corrections WHERE old_vin IS NOT NULL AND new_vin IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY old_vin ORDER BY corrected_at DESC, correction_id DESC
    ) = 1
),
ends AS (
    SELECT old_vin, new_vin AS final_vin, 1 AS hop_count
    FROM kept WHERE new_vin NOT IN (SELECT old_vin FROM kept)
    UNION ALL
    SELECT k.old_vin, e.final_vin, e.hop_count + 1 FROM kept k JOIN ends e ON k.new_vin = e.old_vin
)
SELECT old_vin, final_vin, hop_count, home AS target_fragment,
       (SELECT count(*) FROM halves WHERE vin = old_vin AND home IS NOT NULL) AS moved_rows
FROM kept LEFT JOIN ends USING (old_vin) LEFT JOIN ranges ON final_vin BETWEEN low AND high

WITH restored AS (
    SELECT * FROM deleted_records ANTI JOIN operational_pieces USING (fragment_name, vin, ts)
    QUALIFY row_number() OVER (
        PARTITION BY fragment_name, vin, ts
        ORDER BY deleted_at DESC, speed DESC NULLS LAST, fuel_level DESC NULLS LAST,
                 location_name DESC NULLS LAST
    ) = 1
)
SELECT * EXCLUDE (deleted_at), EXISTS (
    FROM diagnostic_pieces d
    WHERE d.fragment_name = r.fragment_name AND d.vin = r.vin AND d.ts = r.ts
) AS has_partner
FROM restored r

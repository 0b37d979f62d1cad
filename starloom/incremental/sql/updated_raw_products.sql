WITH latest AS (
    FROM crm_prd_updates
    WHERE prd_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prd_id ORDER BY received_at DESC, update_id DESC) = 1
)
FROM crm_prd_info ANTI JOIN latest USING (prd_id)
UNION ALL BY NAME
FROM latest

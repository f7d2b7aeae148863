-- uses: labelled_orders
SELECT email, unnest(['Legacy Customer Group', 'Created Date']) AS key,
    unnest(['Customer groups in the old shop', 'Day of the first order in the old shop'])
        AS description,
    'legacy' AS namespace,
    unnest([string_agg(DISTINCT label, ', ' ORDER BY label), min(created_at)::DATE::VARCHAR])
        AS value,
    'string' AS value_type
FROM labelled_orders GROUP BY email

-- uses: grouped_orders
WITH measured AS (
    SELECT email, (DATE '2025-01-15' - max(created_at)::DATE)::INT AS recency_days,
        count(*) AS frequency, round(coalesce(sum(grand_total), 0), 2)::DECIMAL(20, 2) AS monetary
    FROM grouped_orders
    WHERE email IS NOT NULL AND created_at IS NOT NULL
        AND coalesce(lower(status), '') NOT IN ('canceled', 'closed')
    GROUP BY email
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score,
    'rfm-' || r_score || f_score || m_score AS tag
FROM measured

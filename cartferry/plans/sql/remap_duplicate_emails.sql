-- uses: mistyped_email_pairs, buyer_order_counts
WITH RECURSIVE links AS (
    SELECT unnest([email_a, email_b]) AS here, unnest([email_b, email_a]) AS there
    FROM mistyped_email_pairs
), reached(origin, member) AS (
    SELECT here, here FROM links
    UNION SELECT origin, there FROM reached JOIN links ON here = member
)
SELECT origin AS email, first(member ORDER BY order_count DESC, member) AS final_email,
    max(order_count) FILTER (member = origin) AS order_count, count(*) AS group_size,
    sum(c.order_count)::BIGINT AS merged_order_count
FROM reached JOIN buyer_order_counts c ON c.email = member GROUP BY origin

-- uses: buyers, opted_out_emails, default_addresses, name_spellings, customer_addresses
-- uses: resolve_shared_phones
SELECT b.email,
    (SELECT min(entity_id) FROM customer_accounts a WHERE lower(trim(a.email, ' ')) = b.email)
        AS source_id,
    f.customer_first AS first_name, l.customer_last AS last_name,
    (b.email NOT IN (FROM opted_out_emails))::INT AS accepts_marketing, tax_exempt,
    (SELECT if(count(*) = 0, '', min(rfm_segment)) FROM email_lists s
        WHERE list_name = 'segment' AND lower(trim(s.email, ' ')) = b.email) AS tags,
    (SELECT min(note) FROM resolve_shared_phones p WHERE p.email = b.email) AS note,
    (SELECT count(*) FROM customer_addresses a WHERE a.email = b.email) AS address_count
FROM buyers b
LEFT JOIN default_addresses d USING (email)
LEFT JOIN name_spellings f ON f.typed = d.first_name
LEFT JOIN name_spellings l ON l.typed = d.last_name

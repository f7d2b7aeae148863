-- The extra product texts and their names in the target.
FROM (VALUES
    (188, 'google-shopping-feed', 'title'),
    (189, 'details', 'ingredients'),
    (190, 'google-shopping-feed', 'description'),
    (193, 'details', 'quote'),
    (201, 'details', 'short-description')
) t(attribute_id, namespace, key)

WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
starts AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS first FROM split),
spans AS (SELECT *, unnest(range(first, least(first + 5, len(words) + 1))) AS last FROM starts),
frequent AS (
    SELECT lang, words[first:last] AS words, count(*) AS f FROM spans GROUP BY ALL HAVING f >= 100),
totals AS (SELECT lang, count(*) AS n FROM starts GROUP BY lang),
kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase, unnest(range(1, len(words))) AS cut
    FROM frequent AS own
    WHERE NOT EXISTS (
        FROM frequent AS longer
        WHERE longer.lang = own.lang AND len(longer.words) > len(own.words) AND longer.f >= own.f
            AND contains(
                ' ' || array_to_string(longer.words, ' ') || ' ',
                ' ' || array_to_string(own.words, ' ') || ' '))),
scored AS (
    SELECT kept.lang, phrase, kept.f AS a, head.f AS l, tail.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score, cut::INTEGER AS cut
    FROM kept
    JOIN totals USING (lang)
    JOIN frequent AS head ON head.lang = kept.lang AND head.words = kept.words[:cut]
    JOIN frequent AS tail ON tail.lang = kept.lang AND tail.words = kept.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY kept.lang, phrase ORDER BY score, cut) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score, cut
FROM scored
QUALIFY rank <= 2000

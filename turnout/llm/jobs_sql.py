"""DuckDB queries for the corpus job output columns that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_ALPHABETS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

QUALITY_MEASUREMENTS = rf"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body, {_WORDS} AS words,
            [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
                AS lines
        FROM documents
    ), places AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM texts
    ), passages AS (
        SELECT doc_id, place, n,
            string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
                AS passage
        FROM places
    ), repeated AS (
        SELECT doc_id, place FROM passages WHERE place + 8 <= n QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps (step) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, len(words) < 20 OR 100 * coalesce(n, 0) > 30 * len(words) AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)
"""

URL_SITE_RULES = f"""
    WITH parsed AS (
        SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ALPHABETS}) AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ), rules (site, section) AS (
        VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
    )
    SELECT page_id, host, path, arg_max(site || section, length(site || section)) AS rule
    FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, section)
    GROUP BY page_id, host, path
"""

UNIGRAM_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out,
            translate(unnest(list_append({_WORDS}, '')), {_ALPHABETS}) AS token
        FROM documents
    ), counts AS (
        SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
    ), totals AS (
        SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
    )
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
        sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""

HARD_NEGATIVES = """
    WITH usable AS (
        SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::double)) AS vector FROM embeddings
        WHERE vec_id IS NOT NULL AND label IS NOT NULL
            AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scored AS (
        SELECT anchor.vec_id AS anchor_id, other.vec_id AS id, anchor.label = other.label AS is_alike,
            list_inner_product(anchor.vector, other.vector)::bigint AS score
        FROM usable AS anchor JOIN usable AS other ON anchor.vec_id != other.vec_id WHERE anchor.vec_id % 100 = 0
    ), positives AS (
        SELECT anchor_id, id AS positive_id, score AS positive_score FROM scored WHERE is_alike
        QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
    )
    SELECT anchor_id, positive_id,
        (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, id))::int AS rank,
        id AS negative_id, positive_score, score AS negative_score
    FROM positives JOIN scored USING (anchor_id)
    WHERE NOT is_alike AND 100 * score BETWEEN 30 * positive_score AND 90 * positive_score
    QUALIFY rank <= 10
"""

CHAT_DIGESTS = """
    WITH turns AS (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
    ), joined AS (
        SELECT conv_id, count(*) AS n_turns,
            string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS whole,
            string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS loss
        FROM turns GROUP BY conv_id
    )
    SELECT conv_id, n_turns, sha256(whole) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256
    FROM joined
"""

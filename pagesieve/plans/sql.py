"""Common table expressions shared by the DuckDB queries of several plans.

They favour simplicity over performance, for example by comparing every pair of documents that
share a token, and are intended for small tables.
"""

PRESET_LANGUAGES_SQL = "('ru', 'ua', 'it', 'de', 'gr')"


def lower(text: str) -> str:
    """Return SQL for full Unicode lowercasing. DuckDB misses final sigma and dotted capital I."""
    final_sigma = rf"regexp_replace({text}, '(\pL\pM*)Σ(\PL|$)', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def tokens(text: str) -> str:
    stripped = rf"regexp_replace(coalesce({text}, ''), '[ \t-\r]+$', '')"
    return rf"string_split_regex({lower(stripped)}, '[ \t-\r]')"


def chunk_name(path: str) -> str:
    return f"list_filter(string_split({path}, '/'), lambda piece: piece <> '')[-1]"


def trigrams(text: str) -> str:
    """Return SQL for the character trigrams of an already lowercased column."""
    return (
        f"list_transform(range(1, length({text}) - 1), lambda i: substr({text}, i, 3))"
    )


def not_blank(text: str) -> str:
    return rf"regexp_matches({text}, '[^\x00-\x20]')"


MANIFEST_CTE = f"""listed AS (
    SELECT * FROM (SELECT line, {chunk_name("line")} AS chunk_name FROM chunk_manifest)
    WHERE chunk_name IS NOT NULL)"""

PROCESSED_LOG_CTE = rf"""logged AS (
    SELECT DISTINCT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS chunk_name
    FROM processed_log WHERE {not_blank("line")})"""

COUNTS_CTE = """counts AS (
    SELECT written_at, doc ->> 'language' AS language, (doc ->> 'count')::BIGINT AS count
    FROM (SELECT written_at, CASE WHEN json_valid(line) THEN line END AS doc FROM count_lines)
    WHERE json_type(doc) = 'OBJECT' AND json_type(doc, 'count') IN ('BIGINT', 'UBIGINT'))"""

WORDS_CTE = f"""words AS (
    SELECT * FROM (
        SELECT id, language, unnest({tokens("raw_text")}) AS token
        FROM (SELECT row_number() OVER () AS id, * FROM stored_docs))
    WHERE token <> '')"""

PROFILES_CTE = f"""profiles AS (
    SELECT language,
           row_number() OVER (PARTITION BY language ORDER BY n DESC, trigram)::INT AS rank,
           trigram, n
    FROM (SELECT language, trigram, count(*) AS n
          FROM (SELECT language, unnest({trigrams("text")}) AS trigram
                FROM (SELECT language, {lower("sample_text")} AS text FROM lang_samples
                      WHERE language IS NOT NULL AND {not_blank("sample_text")}))
          GROUP BY ALL)
    QUALIFY rank <= 300)"""


def text_labels_cte(table: str) -> str:
    """Build the ``text_labels(raw_text, label, n_hits)`` CTE for texts that match any profile."""
    return f"""{PROFILES_CTE},
text_labels AS (
    SELECT raw_text, label, n_hits
    FROM (SELECT text_id, language AS label, count(*) AS n_hits
          FROM (SELECT md5(raw_text) AS text_id, unnest({trigrams("text")}) AS trigram
                FROM (SELECT DISTINCT raw_text, {lower("raw_text")} AS text FROM {table}
                      WHERE {not_blank("raw_text")}))
          JOIN profiles USING (trigram) GROUP BY ALL)
    JOIN (SELECT DISTINCT raw_text, md5(raw_text) AS text_id FROM {table}) USING (text_id)
    QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY n_hits DESC, label) = 1)"""


def distances(docs_query: str) -> str:
    """Build the ``docs`` and ``distances(a, b, distance)`` CTEs.

    ``docs`` numbers the rows of ``docs_query``. ``distances`` holds the Jaccard distance of every
    pair that shares a token.
    """
    return f"""docs AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *, list_distinct({tokens("raw_text")}) AS tokens
    FROM ({docs_query})),
held AS (SELECT id, len(tokens) AS size, unnest(tokens) AS token FROM docs),
distances AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b, 1 - count(*)::DOUBLE / (x.size + y.size - count(*)) AS distance
    FROM held x JOIN held y USING (token) GROUP BY x.id, y.id, x.size, y.size)"""


DISTANCES = distances("SELECT * FROM stored_docs WHERE language IS NOT NULL")

URL_DISTANCES = """url_distances AS MATERIALIZED (
    SELECT x.language, x.url AS url_a, y.url AS url_b, min(distance) AS distance
    FROM distances JOIN docs x ON x.id = a JOIN docs y ON y.id = b
    WHERE x.language = y.language AND x.url <> y.url GROUP BY ALL)"""


def clusters(threshold: str = "0.1", source: str = DISTANCES) -> str:
    """Build the near-duplicate clustering CTEs.

    ``clustered`` adds a ``cluster`` ID, the smallest URL in the cluster, to ``docs``.
    ``survivors`` keeps the earliest document in each cluster.
    """
    return f"""RECURSIVE {source}, {URL_DISTANCES},
neighbours AS MATERIALIZED (SELECT * FROM url_distances WHERE distance < ({threshold})::DOUBLE),
reachable AS (
    SELECT language, url, url AS other FROM docs
    UNION
    SELECT r.language, r.url, n.url_b
    FROM reachable r JOIN neighbours n ON n.language = r.language AND n.url_a = r.other),
clustered AS MATERIALIZED (
    SELECT * FROM docs
    JOIN (SELECT language, url, min(other) AS cluster FROM reachable GROUP BY ALL)
    USING (language, url)),
survivors AS MATERIALIZED (
    SELECT * FROM clustered
    QUALIFY row_number() OVER (
        PARTITION BY language, cluster
        ORDER BY processed_at, url, file_path, raw_text NULLS FIRST) = 1)"""


CLUSTERS = clusters()

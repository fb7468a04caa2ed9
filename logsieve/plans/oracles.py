"""Reference SQL for the jobs whose result SQL can state, as tests of the jobs.

Written for DuckDB with the tables registered as views under their names
(``log_records``, ``training_logs``, ``log_wire``, ``documents``). The term
pattern and the smoothed-idf and path-length formulas are the same ones the
jobs use, stated independently here.
"""

# A term: a maximal run of two or more letters, digits or underscores.
TERM_RE = r"[\p{L}\p{N}_]{2,}"

LOG_TABLE_AS_STORED = """
SELECT log_id, timestamp, level, source, message, request_time_ms FROM log_records
"""

MESSAGE_CODE_POINTS = """
SELECT log_id, CAST(length(message) AS INTEGER) AS message_length FROM log_records
"""

_TERMS = """
SELECT {key}, CAST(i - 1 AS INTEGER) AS position, terms[i] AS term
FROM (SELECT {key}, regexp_extract_all(lower({text}), '{re}') AS terms FROM {table}) t,
     LATERAL (SELECT unnest(generate_series(1, len(t.terms))) AS i) s
"""

MESSAGE_TERMS = _TERMS.format(key="log_id", text="message", table="log_records", re=TERM_RE)
DOCUMENT_TERMS = _TERMS.format(key="doc_id", text="text", table="documents", re=TERM_RE)

_FITTED = "(SELECT * FROM training_logs WHERE message IS NOT NULL AND request_time_ms IS NOT NULL)"

_VOCAB = """
counts AS (
  SELECT term, count(*) AS count
  FROM (SELECT unnest(regexp_extract_all(lower({text}), '{re}')) AS term FROM {rows})
  GROUP BY term ORDER BY count DESC, term LIMIT 100
),
vocab AS (SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, term, count FROM counts)
"""

_IDF = """
docs AS (SELECT list_distinct(regexp_extract_all(lower({text}), '{re}')) AS terms FROM {rows}),
dfs AS (SELECT term, count(*) AS df FROM (SELECT unnest(terms) AS term FROM docs) GROUP BY term),
idf AS (
  SELECT v.term, CAST(coalesce(d.df, 0) AS BIGINT) AS df,
         ln((1.0 + (SELECT count(*) FROM {rows})) / (1.0 + coalesce(d.df, 0))) + 1.0 AS idf
  FROM vocab v LEFT JOIN dfs d ON v.term = d.term
)
"""

_TFIDF = """
toks AS (
  SELECT {key}, unnest(regexp_extract_all(lower({text}), '{re}')) AS term FROM {table} WHERE {text} IS NOT NULL
),
raw AS (
  SELECT t.{key}, t.term, count(*) * any_value(i.idf) AS w
  FROM toks t JOIN idf i ON t.term = i.term GROUP BY t.{key}, t.term
)
SELECT {key}, term, w / sqrt(sum(w * w) OVER (PARTITION BY {key})) AS weight FROM raw
"""


def _vocab_sql(text: str, rows: str) -> str:
    return "WITH " + _VOCAB.format(text=text, re=TERM_RE, rows=rows)


TRAINING_VOCABULARY = _vocab_sql("message", _FITTED) + "SELECT term_index, term, count FROM vocab"
DOCUMENT_VOCABULARY = _vocab_sql("text", "documents") + "SELECT term_index, term, count FROM vocab"

TRAINING_IDF = _vocab_sql("message", _FITTED) + "," + _IDF.format(text="message", re=TERM_RE, rows=_FITTED) + "SELECT term, df, idf FROM idf"
DOCUMENT_IDF = _vocab_sql("text", "documents") + "," + _IDF.format(text="text", re=TERM_RE, rows="documents") + "SELECT term, df, idf FROM idf"

MESSAGE_TFIDF = (
    _vocab_sql("message", _FITTED)
    + ","
    + _IDF.format(text="message", re=TERM_RE, rows=_FITTED)
    + ","
    + _TFIDF.format(key="log_id", text="message", table="log_records", re=TERM_RE)
)
DOCUMENT_TFIDF = (
    _vocab_sql("text", "documents")
    + ","
    + _IDF.format(text="text", re=TERM_RE, rows="documents")
    + ","
    + _TFIDF.format(key="doc_id", text="text", table="documents", re=TERM_RE)
)

TRAINING_SCALER = f"""
WITH f AS (SELECT CAST(request_time_ms AS DOUBLE) AS t, CAST(length(message) AS DOUBLE) AS l FROM {_FITTED})
SELECT 'request_time_ms' AS feature, avg(t) AS mean,
       CASE WHEN stddev_pop(t) = 0 THEN 1.0 ELSE stddev_pop(t) END AS scale FROM f
UNION ALL
SELECT 'message_length', avg(l), CASE WHEN stddev_pop(l) = 0 THEN 1.0 ELSE stddev_pop(l) END FROM f
"""

LOG_ZSCORES = f"""
WITH f AS (SELECT CAST(request_time_ms AS DOUBLE) AS t, CAST(length(message) AS DOUBLE) AS l FROM {_FITTED}),
s AS (
  SELECT avg(t) AS mt, CASE WHEN stddev_pop(t) = 0 THEN 1.0 ELSE stddev_pop(t) END AS st,
         avg(l) AS ml, CASE WHEN stddev_pop(l) = 0 THEN 1.0 ELSE stddev_pop(l) END AS sl FROM f
)
SELECT log_id, (request_time_ms - s.mt) / s.st AS z_request_time, (length(message) - s.ml) / s.sl AS z_message_length
FROM log_records, s
"""

TRAINING_FIT_REASONS = """
SELECT CASE WHEN message IS NULL THEN 'null_message' WHEN request_time_ms IS NULL THEN 'null_latency' ELSE 'fitted' END AS reason,
       count(*) AS rows
FROM training_logs GROUP BY 1
"""

# c(m), the average path length of m rows, for the leaf sizes of the fixed forest.
_C = "(2.0 * (ln({m} - 1.0) + 0.5772156649015329) - 2.0 * ({m} - 1.0) / {m})"

FIXED_FOREST_SCORES = f"""
SELECT log_id,
       -pow(2.0, -((CASE WHEN request_time_ms <= 500 THEN 1 + {_C.format(m=200)} ELSE 1 + {_C.format(m=56)} END
                   + CASE WHEN request_time_ms > 5000 THEN 1 + {_C.format(m=6)}
                          WHEN request_time_ms <= 100 THEN 2 + {_C.format(m=90)}
                          ELSE 2 + {_C.format(m=160)} END) / 2.0) / {_C.format(m=256)}) AS raw_score
FROM log_records WHERE request_time_ms IS NOT NULL
"""

PARTITION_RANGES = """
SELECT topic, partition, count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM log_wire GROUP BY topic, partition
"""

FIRST_OF_EACH_PAYLOAD = """
SELECT topic, partition, "offset", timestamp, value FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") AS rn
  FROM log_wire WHERE value IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT topic, partition, "offset", timestamp, value FROM log_wire WHERE value IS NULL
"""

ERROR_ROWS = """
SELECT log_id, timestamp, level, source, message, request_time_ms FROM log_records WHERE level = 'ERROR'
"""

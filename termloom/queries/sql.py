"""DuckDB SQL fragments shared by the reference queries used in tests.

They favor readability over scalability and are independent of the Spark implementation,
sharing no regex or formula with it.
"""

FILES = "SELECT file_name AS doc_id, text FROM corpus_files"


def split_terms(text: str) -> str:
    """Tokenize text by putting each word on its own line and extracting the non-empty lines."""
    word_pattern = r"[ \t\x0B\f]*([\p{L}\p{Nd}_]+)[ \t\x0B\f]*"
    delimited = (
        rf"regexp_replace({text}, '{word_pattern}', chr(10) || '\1' || chr(10), 'g')"
    )
    return rf"regexp_extract_all({delimited}, '[^\r\n]+')"


def extract_words(text: str) -> str:
    return rf"regexp_extract_all({text}, '[\p{{L}}\p{{Nd}}_]+')"


def is_word(term: str) -> str:
    return rf"regexp_full_match({term}, '[\p{{L}}\p{{Nd}}_]+')"


def split_lines(text: str) -> str:
    return rf"string_split_regex({text}, '\r\n|\r|\n')"


def split_query(query: str) -> str:
    return f"regexp_extract_all({query}, '[^ ]+')"


def rank(
    partition_by: str = "NULL", score: str = "score", tie_break: str = "doc_id"
) -> str:
    order_by = f"round({score}, 6) DESC, {tie_break}"
    return (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS rank"
    )


def index(documents: str = FILES, split=split_terms, scope: str = "0") -> str:
    """Return the ``texts``, ``tokens``, ``counts`` and ``postings`` CTEs."""
    return f"""
    texts AS (SELECT {scope} AS scope, * FROM ({documents})),
    tokens AS (SELECT scope, doc_id, unnest({split("text")}) AS term FROM texts),
    counts AS (SELECT scope, term, doc_id, count(*) AS cnt FROM tokens GROUP BY ALL),
    sizes AS (SELECT scope, count(DISTINCT doc_id) AS n_docs FROM texts GROUP BY ALL),
    frequencies AS (SELECT scope, term, count(*) AS df FROM counts GROUP BY ALL),
    postings AS (
        SELECT *, 1 + log10(cnt) AS tf, log10(1 + n_docs / df) AS idf, tf * idf AS tfidf
        FROM counts JOIN frequencies USING (scope, term) JOIN sizes USING (scope)
    )"""


def hits(
    queries: str = "saved_queries", weight: str = "tfidf", postings: str = "postings"
) -> str:
    """Return the ``typed`` and ``hits`` CTEs, which must follow those from ``index``."""
    return f"""
    typed AS (SELECT query_id, unnest({split_query("query_text")}) AS term FROM {queries}),
    hits AS (
        SELECT query_id, scope, doc_id, sum({weight}) AS score
        FROM typed JOIN {postings} USING (term) GROUP BY ALL
    )"""


def literal_queries(*queries: str) -> str:
    """Return a VALUES table of the given queries, with IDs starting at 1."""
    rows = ", ".join(
        f"({query_id}, '{query}')" for query_id, query in enumerate(queries, 1)
    )
    return f"(VALUES {rows}) AS given(query_id, query_text)"


def files_after_changes(changes: str = "file_changes") -> str:
    """Return a query for ``corpus_files`` with the given upserts and deletes applied."""
    return f"""
    WITH last AS (
        SELECT * FROM {changes} WHERE change_kind IN ('put', 'delete')
        QUALIFY row_number() OVER (
            PARTITION BY file_id ORDER BY changed_at DESC, change_id DESC) = 1
    )
    SELECT file_id, shelf, folder, file_name, modified_at, text
    FROM corpus_files ANTI JOIN last USING (file_id)
    UNION ALL
    SELECT file_id, shelf, folder, file_name, changed_at, text FROM last WHERE change_kind = 'put'
    """


TOP_TEN = (
    f"SELECT query_id, doc_id, score, {rank('query_id')} FROM hits QUALIFY rank <= 10"
)

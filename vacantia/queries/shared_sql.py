"""DuckDB SQL fragments shared by the reference queries.

The reference queries favour simplicity over scalability. They share no rule tables
with the Spark code, so the tests compare two independent implementations.
"""

SPACE = r"\s\x{0B}\x{85}\pZ"
WORD = r"\pL\pN_"
NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def non_blank(text: str) -> str:
    return f"nullif({trim(text)}, '')"


def collapse_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '[{SPACE}]+', ' ', 'g')"


def clean(text: str) -> str:
    without_html = f"regexp_replace(coalesce({text}, ''), '<[^>]+>', ' ', 'g')"
    without_urls = f"regexp_replace({without_html}, 'https?://[^{SPACE}]+', ' ', 'g')"
    return f"trim(regexp_replace(regexp_replace({without_urls}, '[^A-Za-z0-9+#./-]', ' ', 'g'), ' +', ' ', 'g'))"


def title(text: str) -> str:
    cased_letters = r"\p{Lu}\p{Ll}\p{Lt}"
    tokens = f"regexp_extract_all({text}, '[{cased_letters}]+|[^{cased_letters}]+')"
    return f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"


def number(text: str) -> str:
    numeric_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({trim(text)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({trim(text)}, '{numeric_pattern}') AND isfinite({value}) THEN {value} END"


def hyphenate_date(date_text: str) -> str:
    return rf"regexp_replace({trim(date_text)}, '^(\d\d\d\d)(\d\d)(\d\d)$', '\1-\2-\3')"


def timestamp(text: str) -> str:
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({trim(text)}, '{date_pattern}({time_pattern})?')
            THEN timezone('UTC', try_cast({trim(text)} AS TIMESTAMP))
        WHEN regexp_full_match({trim(text)}, '{date_pattern}{time_pattern}(Z|[+-]\d\d:\d\d)')
            THEN try_cast({trim(text)} AS TIMESTAMPTZ) END"""


def contains_whole_word(text: str, phrase: str, word_chars: str = WORD) -> str:
    pattern = f"'(^|[^{word_chars}])' || regexp_escape(lower({phrase})) || '($|[^{word_chars}])'"
    return f"CASE WHEN contains({text}, lower({phrase})) THEN regexp_matches({text}, {pattern}) ELSE false END"


def terms(relation: str, key: str) -> str:
    """Build SQL returning a (key, term) row per unigram and bigram in the ``text`` column of ``relation``."""
    return f"""
    WITH words AS (
        SELECT {key}, unnest(found) AS word, generate_subscripts(found, 1) AS place
        FROM (SELECT {key}, regexp_extract_all(lower(text), '[{WORD}]{{2,}}') AS found FROM {relation})),
    kept AS (
        SELECT {key}, word, lead(word) OVER (PARTITION BY {key} ORDER BY place) AS next_word FROM words
        WHERE word NOT IN (SELECT term FROM term_lists WHERE list_name = 'stop_words'))
    SELECT {key}, word AS term FROM kept
    UNION ALL SELECT {key}, word || ' ' || next_word FROM kept WHERE next_word IS NOT NULL"""


def rounded(value: str, decimals: int = 2) -> str:
    return f"round(try_cast({value} AS DECIMAL(30, 9)), {decimals})::DOUBLE"


def month(timestamp_expr: str) -> str:
    return f"strftime(timezone('UTC', {timestamp_expr}), '%Y-%m')"


STORED_POSTINGS = f"""
SELECT *, coalesce((low + high) / 2, low, high) AS mid, {month("posted_date")} AS month,
    list_filter(list_transform(string_split(coalesce(skill_tags, ''), '|'), lambda tag: {trim("tag")}),
                lambda tag: lower(tag) NOT IN ('', 'nan', 'none', '<na>')) AS skills
FROM (SELECT *, CASE WHEN NOT isnan(salary_min_lpa) THEN salary_min_lpa END AS low,
                CASE WHEN NOT isnan(salary_max_lpa) THEN salary_max_lpa END AS high FROM postings)
"""

MENTIONS = f"""
SELECT *, unnest(skills) AS skill, generate_subscripts(skills, 1)::INT AS mention_no FROM ({STORED_POSTINGS})
"""

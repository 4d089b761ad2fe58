"""Named lists of keywords, stop words and abbreviations, with built-in defaults for data and AI jobs."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators.rows import require_columns
from vacantia.sources import schemas
from vacantia.sources.files import read_input
from vacantia.sources.stored import create_literal_table

# Keywords for selecting relevant ads from a market dump, matched as whole words.
DUMP_KEYWORDS = (
    "data scientist",
    "data science",
    "data analyst",
    "data analytics",
    "business analyst",
    "business intelligence",
    "bi analyst",
    "data engineer",
    "machine learning",
    "ml engineer",
    "artificial intelligence",
    "ai engineer",
    "nlp",
    "natural language processing",
    "deep learning",
    "analytics",
    "power bi",
    "tableau",
    "sql",
    "python",
    "pandas",
    "numpy",
    "scikit",
    "statistics",
    "statistical",
    "forecasting",
    "predictive modeling",
    "big data",
    "spark",
    "hadoop",
    "etl",
    "data warehouse",
    "data warehousing",
    "cloud data",
    "azure data",
    "aws data",
    "gcp data",
    "llm",
    "genai",
    "generative ai",
    "rag",
    "prompt engineering",
)

# Keywords for selecting static ads for the working set, matched as substrings.
SAMPLE_KEYWORDS = (
    "data scientist",
    "data science",
    "data analyst",
    "business analyst",
    "business intelligence",
    "bi analyst",
    "data engineer",
    "machine learning",
    "ml engineer",
    "artificial intelligence",
    "ai engineer",
    "nlp",
    "natural language processing",
    "analytics",
    "sql",
    "python",
    "power bi",
    "tableau",
    "data visualization",
    "etl",
    "data warehouse",
    "big data",
    "spark",
    "cloud",
    "llm",
    "genai",
    "generative ai",
    "rag",
)

# Maps user-entered skill aliases, normalized to lowercase alphanumerics, to canonical skill names.
SKILL_ABBREVIATIONS = {
    "nlp": "Natural Language Processing",
    "naturallanguageprocessing": "Natural Language Processing",
    "ml": "Machine Learning",
    "machinelearning": "Machine Learning",
    "sklearn": "Scikit-learn",
    "scikitlearn": "Scikit-learn",
    "tfidf": "TF-IDF",
    "rag": "RAG",
    "llm": "LLM",
    "genai": "Generative AI",
    "sql": "SQL",
    "python": "Python",
}


def built_in_term_lists(spark: SparkSession) -> DataFrame:
    """Return the built-in term lists and Spark's English stop words as a DataFrame."""
    terms_by_list = {
        "dump_relevance": DUMP_KEYWORDS,
        "sample_relevance": SAMPLE_KEYWORDS,
        "stop_words": StopWordsRemover.loadDefaultStopWords("english"),
    }
    rows = [
        (list_name, term, None)
        for list_name, terms in terms_by_list.items()
        for term in terms
    ]
    rows += [
        ("skill_fallback", term, skill) for term, skill in SKILL_ABBREVIATIONS.items()
    ]
    return create_literal_table(spark, schemas.TERM_LISTS, rows)


def read_term_lists(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the term lists from ``path``, or return the built-in lists if ``path`` is None."""
    if path is None:
        return built_in_term_lists(spark)
    terms_df = read_input(spark, path, schemas.TERM_LISTS, ordered=False)
    require_columns(terms_df, ("list_name", "term"), "the table of term lists")
    return (
        terms_df
        if "maps_to" in terms_df.columns
        else terms_df.withColumn("maps_to", F.lit(None).cast("string"))
    )

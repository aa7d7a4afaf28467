"""Constants of the order-change data model.

Values here fix the behaviour users rely on: topic names, which change
operations count as upserts, the word-cloud stop words and the ranking
parameters.
"""

# Topic of order changes: "<server prefix>.<schema>.<table>".
TOPIC_PREFIX = "kitchen"
ORDERS_TOPIC = "kitchen.public.orders"


def table_topic(table: str) -> str:
    """The topic that carries the changes of an operational table."""
    return f"{TOPIC_PREFIX}.public.{table}"


# Change operations. Short and long names both mean an upsert; only the short
# delete name removes an order. Comparison is exact and case-sensitive.
UPSERT_OPS = ("c", "u", "r", "create", "update", "read")
DELETE_OP = "d"
STATE_OPS = UPSERT_OPS + (DELETE_OP,)

# Word-cloud stop words, dropped after tokenizing descriptions.
STOP_WORDS = ("and", "the", "please", "with", "no", "add", "make", "it")

# Word-cloud tokenizer: split on runs of anything that is not a Unicode letter,
# Unicode digit or underscore, then keep pieces made only of a-z.
WORD_SPLIT_PATTERN = r"[^\p{L}\p{N}_]+"
WORD_KEEP_PATTERN = r"^[a-z]+$"

# Search analyzer for text fields: words with inner apostrophes or dots.
SEARCH_TERM_PATTERN = r"[\p{L}\p{N}_]+(?:['.’][\p{L}\p{N}_]+)*"

# BM25 parameters.
BM25_K1 = 1.2
BM25_B = 0.75

# Fields of the serving document that full-text search reads.
SEARCH_TEXT_FIELDS = ("customer", "menu_item", "description")
SEARCH_KEYWORD_FIELDS = ("restaurant",)

# Dashboard defaults.
TOP_K = 10
TOP_WORDS_K = 20
KPI_CAP = 10
SEARCH_SIZE = 10

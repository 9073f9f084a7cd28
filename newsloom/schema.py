"""Column lists, table schemas and placeholder values shared by all jobs."""

CANONICAL_COLUMNS = (
    "source_name",
    "title",
    "description",
    "url",
    "published_at",
    "fetched_at",
    "country",
    "category",
    "domain",
    "language",
    "social_image",
    "source_system",
)
COLUMNS_WITH_AUTHOR = ("source_name", "author", *CANONICAL_COLUMNS[1:])
ARTICLE_COLUMNS = (*COLUMNS_WITH_AUTHOR, "topic_country")
TIME_COLUMNS = ("published_at", "fetched_at")

# Spark tables have no row order, so "first" always means the lowest value of a sortable column.
INGEST_SEQ_COLUMN = "ingest_seq"
INGEST_METADATA_COLUMNS = (INGEST_SEQ_COLUMN, "batch_id")

NEWSAPI = "NewsAPI"
GDELT = "GDELT"
WORLDNEWS = "WorldNewsAPI"

# Placeholders for a missing value, no matching country rule and no matching category rule, respectively.
UNKNOWN = "Unknown"
OTHER = "Other"
GENERAL = "general"

RAW_ARTICLES_SCHEMA = "ingest_seq bigint, batch_id bigint, " + ", ".join(
    f"{name} string" for name in ARTICLE_COLUMNS
)
STORED_ARTICLES_SCHEMA = """
    article_id bigint, source_name string, author string, title string, description string, url string,
    published_at timestamp_ntz, fetched_at timestamp_ntz, country string, category string, domain string,
    language string, social_image string, source_system string, content string
"""
NEWSAPI_RESPONSES_SCHEMA = """
    batch_id bigint, request_seq int, endpoint string, status int, fetched_at timestamp_ntz, body string
"""
WORLDNEWS_RESPONSES_SCHEMA = (
    "batch_id bigint, status int, fetched_at timestamp_ntz, body string"
)
FEED_FILES_SCHEMA = "file_path string, landed_at timestamp_ntz, content string"
NEW_TEXTS_SCHEMA = "text_id bigint, submitted_at timestamp_ntz, text string"
KEYWORD_RULES_SCHEMA = "rule_id bigint, rule_set string, label string, keyword string"
STOP_WORDS_SCHEMA = "word string"
SAVED_VIEWS_SCHEMA = """
    view_id bigint, sources array<string>, categories array<string>, countries array<string>,
    search_text string, start_date date, end_date date
"""

"""Schemas and column groups shared across the library.

Triples are stored as flat rows so that filters on any term are pushed down to the Parquet scan. A *graph*
is a table of triples with set semantics. A *bag* is a multiset of triples: it has a ``copies`` column
instead of duplicate rows, so a triple reached by a billion paths is still a single row.
"""

OBJECT = ("o", "o_kind", "o_datatype", "o_lang")
TRIPLE = ("s", "p", *OBJECT)

# Default document type and schema name for subjects with no declared type.
UNTYPED = "none"

TRIPLE_SCHEMA = (
    "s string, p string, o string, o_kind string, o_datatype string, o_lang string"
)
BAG_SCHEMA = f"{TRIPLE_SCHEMA}, copies bigint"

# A triple as exported or received, before implicit datatypes are filled in.
RAW_TRIPLE = ("s", "s_kind", "p", *OBJECT)
RAW_TRIPLE_SCHEMA = ", ".join(f"{name} string" for name in RAW_TRIPLE)
EXPORT_SCHEMA = f"triple_id bigint, {RAW_TRIPLE_SCHEMA}"

CHANGE_SCHEMA = (
    "change_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, change_op string, "
    f"editor string, {RAW_TRIPLE_SCHEMA}"
)

SOURCE_SCHEMA = (
    "source_id bigint, source_group string, endpoint string, query_text string, row_limit bigint, "
    "page_size bigint, reported_count bigint, exclude_patterns array<string>"
)

PAGE = ("source_id", "page_offset")
RESPONSE_SCHEMA = (
    "fetch_id bigint, source_id bigint, page_offset bigint, page_limit bigint, "
    "fetched_at timestamp_ntz, http_status int, response_body string"
)

# ``copies`` and ``vals`` are parallel arrays; without ``copies``, each value counts once. A document's values are
# split across ``n_parts`` rows, indexed from 0 by ``part``. The two group fields are null unless requested.
DOCUMENT_SCHEMA = (
    "doc_uri string, doc_type string, part int, n_parts int, "
    "features array<struct<feature_key string, vals array<string>, copies array<bigint>>>, "
    "labelsGroup struct<vals array<string>, copies array<bigint>>, "
    "namesGroup struct<vals array<string>, copies array<bigint>>, "
    "stored_at timestamp_ntz"
)

TYPE_SCHEMA = (
    "type_name string, definitions array<struct<feature_key string, datatype string>>"
)

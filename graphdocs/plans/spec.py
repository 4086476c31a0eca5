"""The job spec: which sources to harvest, and where to store the documents.

See the README for the YAML format and ``jobs/specs`` for examples.
"""

import hashlib
import pkgutil
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from os import PathLike
from urllib.parse import urljoin

from graphdocs.config import Section
from graphdocs.operators.documents import DocumentRules
from graphdocs.operators.enrichment import (
    Hook,
    make_inverse_links_hook,
    make_linked_labels_hook,
)
from graphdocs.operators.patterns import TRIPLE_VARIABLES, GraphPattern, PatternError
from graphdocs.sources.endpoints import EndpointClient, is_remote
from graphdocs.sources.http import HttpTransport
from graphdocs.sources.paged import FAILURE_POLICIES
from graphdocs.vocabulary import Vocabulary

SOURCE_GROUPS = ("entities", "enrichments")
DEFAULT_PAGE_SIZE = 1_000


@dataclass(frozen=True)
class Source:
    """A query against a single endpoint, which is either a URL or a table location."""

    name: str
    group: str
    endpoint: str
    query_text: str
    prefixes: Mapping[str, str] = field(default_factory=dict)
    row_limit: int | None = None
    page_size: int = DEFAULT_PAGE_SIZE
    exclude_patterns: tuple[str, ...] = ()

    @property
    def pattern(self) -> GraphPattern:
        """The query parsed for matching against a table. The query text may span lines and end with a dot."""
        single_line = re.sub(r"\s*\n\s*", " ", self.query_text)
        return GraphPattern.from_text(single_line.removesuffix(" ."), self.prefixes)


@dataclass(frozen=True)
class SavedPages:
    """Locations of the sources and responses saved by previous harvests."""

    sources: str
    responses: str


@dataclass(frozen=True)
class StoreSpec:
    """Document store settings. The store is file-based if ``path`` is set, and uses a connector otherwise."""

    path: str | None = None
    format: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    group_fields: bool = False


@dataclass(frozen=True)
class JobSpec:
    sources: tuple[Source, ...] = ()
    saved_pages: SavedPages | None = None
    rules: DocumentRules = DocumentRules()
    store: StoreSpec = field(default_factory=StoreSpec)
    client: EndpointClient = EndpointClient()
    on_error: str = "fail"
    app_name: str = "graphdocs"
    master: str | None = None
    hooks: tuple[Hook, ...] = ()

    def source(self, name: str) -> Source:
        return {source.name: source for source in self.sources}[name]

    def fingerprint(self, data_dir: str | None) -> str:
        """Hash the settings that determine the triple pool and its destination, so no other spec resumes from it."""
        hash_inputs = (
            self.sources,
            self.saved_pages,
            self.rules.vocabulary,
            self.on_error,
            self.store,
            data_dir,
        )
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:16]


def load_spec(location: str | PathLike | None) -> JobSpec:
    """Read and validate the YAML job spec at a path or URL. Raises ``ConfigError``."""
    spec = Section.load(location, "job spec")
    if "extends" in spec.entries:
        base = Section.load(
            urljoin(str(location), spec.get("extends", str)), "job spec"
        )
        overrides = {
            key: value for key, value in spec.entries.items() if key != "extends"
        }
        spec = Section(_deep_merge(base.entries, overrides), spec.place)
    spec.only(
        "spark",
        "vocabulary",
        *SOURCE_GROUPS,
        "savedPages",
        "requests",
        "hooks",
        "store",
    )
    session = spec.section("spark").only("appName", "master")
    store = spec.section("store").only(
        "path", "format", "elasticsearch.hadoop", "exclude.features", "groupFields"
    )
    requests = spec.section("requests")
    requests.only(
        "onError",
        "connections",
        "pagesPerTask",
        "attempts",
        "pauseSeconds",
        "timeoutSeconds",
        "ordered",
    )

    sources = tuple(
        source for group in SOURCE_GROUPS for source in _parse_sources(spec, group)
    )
    saved_pages = None
    if "savedPages" in spec.entries:
        saved_section = spec.section("savedPages").only("sources", "responses")
        saved_pages = SavedPages(
            saved_section.get("sources", str), saved_section.get("responses", str)
        )
    elif "entities" not in spec.entries:
        spec.fail("entities", "is required unless there are savedPages")
    on_error = requests.get("onError", str, "fail")
    if on_error not in FAILURE_POLICIES:
        requests.fail("onError", f"must be one of {', '.join(FAILURE_POLICIES)}")

    return JobSpec(
        sources=sources,
        saved_pages=saved_pages,
        rules=DocumentRules(spec.vocabulary(), store.texts("exclude.features")),
        store=StoreSpec(
            path=store.get("path", str, None),
            format=store.get("format", str, None),
            options=_parse_store_options(store),
            group_fields=store.get("groupFields", bool, False),
        ),
        client=_build_client(requests),
        on_error=on_error,
        app_name=session.get("appName", str, "graphdocs"),
        master=session.get("master", str, None),
        hooks=tuple(
            _parse_hook(entry, spec.vocabulary()) for entry in spec.sections("hooks")
        ),
    )


def _deep_merge(base: dict, overrides: dict) -> dict:
    """Merge nested dicts recursively. Any other value in ``overrides`` replaces the one in ``base``."""
    nested_keys = {
        key
        for key in overrides
        if isinstance(overrides[key], dict) and isinstance(base.get(key), dict)
    }
    return (
        base
        | overrides
        | {key: _deep_merge(base[key], overrides[key]) for key in nested_keys}
    )


def _parse_hook(entry: Section, vocabulary: Vocabulary) -> Hook:
    match entry.get("use", str):
        case "inverseLinks":
            entry.only("use", "predicate", "inverse")
            return make_inverse_links_hook(
                entry.get("predicate", str), entry.get("inverse", str)
            )
        case "linkedLabels":
            entry.only("use", "predicates", "lang")
            return make_linked_labels_hook(
                entry.texts("predicates"), entry.get("lang", str), vocabulary
            )
        case name:
            entry.only("use")
            try:
                return pkgutil.resolve_name(name)
            except (ImportError, AttributeError, ValueError) as error:
                entry.fail(
                    "use",
                    f"must be inverseLinks, linkedLabels or a module:function ({error})",
                )


def _parse_sources(spec: Section, group: str) -> Iterator[Source]:
    for entry in spec.sections(group):
        entry.only(
            "endpoint",
            "prefixes",
            "queries",
            "partitionSize",
            "exclude.predicate.patterns",
        )
        if not entry.sections("queries"):
            entry.fail("queries", "must list at least one query")
        for query in entry.sections("queries"):
            query.only("name", "q", "limit")
            source = Source(
                name=query.get("name", str, query.place),
                group=group,
                endpoint=entry.get("endpoint", str),
                query_text=query.get("q", str).strip(),
                prefixes=entry.text_map("prefixes"),
                row_limit=query.number("limit", least=0, default=None),
                page_size=entry.number(
                    "partitionSize", least=1, default=DEFAULT_PAGE_SIZE
                ),
                exclude_patterns=entry.texts("exclude.predicate.patterns"),
            )
            if unbound := set(TRIPLE_VARIABLES) - set(
                re.findall(r"[?$](\w+)", source.query_text)
            ):
                query.fail("q", f"does not bind ?{min(unbound)}")
            if not is_remote(source.endpoint):
                try:
                    source.pattern.connected(TRIPLE_VARIABLES)
                except PatternError as error:
                    query.fail("q", f"cannot be matched against a table: {error}")
            yield source


def _parse_store_options(store: Section) -> dict[str, str]:
    options = store.section("elasticsearch.hadoop")
    for name, value in options.entries.items():
        if not isinstance(value, str | int | float):
            options.fail(name, "must be a text, a number, true or false")
    return {
        str(name): str(value).lower() if isinstance(value, bool) else str(value)
        for name, value in options.entries.items()
    }


def _build_client(requests: Section) -> EndpointClient:
    defaults = EndpointClient()
    return EndpointClient(
        transport=HttpTransport(
            requests.number("timeoutSeconds", 1, HttpTransport.timeout_seconds)
        ),
        connections=requests.number("connections", 1, defaults.connections),
        attempts=requests.number("attempts", 1, defaults.attempts),
        pause_seconds=requests.number("pauseSeconds", 0, defaults.pause_seconds),
        ordered=requests.get("ordered", bool, defaults.ordered),
        pages_per_task=requests.number("pagesPerTask", 1, defaults.pages_per_task),
    )

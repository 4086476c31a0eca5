"""A small company dataset covering the edge cases that jobs tend to get wrong.

All data, including the malformed responses, is synthetic. Terms are sampled from short lists so
that duplicates, cycles, shared values and near-duplicate strings are common.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graphdocs.jobs.dataset import (
    CLASS,
    DIRECT,
    ENTITY,
    LINKED_ONTOLOGY,
    LINKED_PROPERTY,
    TABLE_SCHEMAS,
    VOCABULARY,
)
from tests.support import (
    LABEL,
    SAME_AS,
    TYPE,
    XSD,
    link,
    literal,
    sparql_results_json,
    solution,
)

ENTITIES = [f"{ENTITY}E{n}" for n in range(36)] + [f"{ENTITY}É 🏭", ENTITY]
RESOURCES = [f"http://linked.example/resource/R{n}" for n in range(14)] + [
    'http://linked.example/a b<"\\>'
]
BLANK_NODES = [f"_:a{n}" for n in range(6)]
DANGLING_URIS = [
    f"{ENTITY}gone",
    f"{ENTITY}lost",
    "http://kbXexample/entity/E1",
    "HTTP://KB.EXAMPLE/entity/E2",
]
CLASSES = [
    CLASS + name for name in ("Company", "Company", "Firm", "Bank", "Person", "Place")
]
LINK_PREDICATES = [
    DIRECT + name
    for name in (
        "parent",
        "locatedIn",
        "chief",
        "birthPlace",
        "headquarters",
        "country",
        "partner",
        "subsidiary",
    )
]
LITERAL_PREDICATES = [
    *[LABEL] * 6,
    *(
        DIRECT + name
        for name in (
            "name",
            "altLabel",
            "nickname",
            "employees",
            "founded",
            "registryCode",
        )
    ),
    *(
        LINKED_PROPERTY + name
        for name in ("establishedDate", "establishedDateNote", "registryCode", "staff")
    ),
    "https://kb.example/prop/direct/name",
    "https://linked.example/property/establishedDate",
    "http://kb.example/prop/WDT-Statement/amount",
    f"{DIRECT}via?u=http://old.example/a",
    f"{DIRECT}via?u=http://old.example/b",
    "urn:kb:legacy.code",
    "http://",
]
NULL_SENTINELS = ["+0000-00-00T00:00:00Z", "+0000-00-00t00:00:00z"]
NAMES = [
    "Acme Works",
    "acme  works!",
    "Works, Acme",
    "Acme Workss",
    "Acme",
    "Ácme",
    "Acme Acme",
    "工場 🏭",
    "�",
    "7",
]
LITERAL_VALUES = [
    *NAMES * 2,
    *NULL_SENTINELS,
    *(
        "",
        " \t",
        " ",
        'say "hi"\\\r\n',
        f" {NULL_SENTINELS[0]}",
        ENTITIES[1],
        CLASSES[0],
    ),
    *(
        "12",
        "012",
        "12\n",
        "+5",
        "5.",
        ".5",
        ".",
        "1e3",
        "١٢",
        "9" * 19,
        "true",
        "TRUE",
        "0000",
        "1999",
    ),
    *(
        "2024-02-29",
        "2023-02-29",
        "1582-10-10",
        "0000-01-01",
        "2020-01-01T24:00:00",
        "2020-01-01T23:59:59.5+14:00",
    ),
]
DATATYPES = [
    None,
    "string",
    "token",
    "integer",
    "decimal",
    "boolean",
    "gYear",
    "date",
    "dateTime",
]
LANGUAGES = ["en", "en", "en", "EN", "en-GB", "de", "pt-BR", "den", "ja"]
FEATURE_KEYS = [
    "std_example:rdfs#label",
    "kb_example:prop:direct:name",
    "kb_example:prop:direct:altLabel",
    "old",
    None,
]
START_TIME = datetime(2024, 3, 31, 0, 50)

_SCHEMAS = {
    **TABLE_SCHEMAS,
    "stored_documents": (
        "doc_uri string, doc_type string, features array<struct<feature_key string, vals array<string>>>, "
        "stored_at timestamp_ntz"
    ),
    "nation": "n_nationkey int, n_name string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_mktsegment string, c_acctbal double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_quantity double, l_returnflag string",
}


class EdgeCaseDataset(random.Random):
    """Generates random rows for each table, using the method named after that table."""

    def write(self, output_dir: Path) -> str:
        self.main = self._repeated([self._triple(ENTITIES) for _ in range(1_100)])
        for name, ddl in _SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            records = [
                dict(zip(schema.names, row, strict=True))
                for row in getattr(self, name)()
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
            )
        return str(output_dir)

    def _repeated(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def _some(self, make_item, most: int = 4) -> list | None:
        return (
            None
            if self.random() < 0.1
            else [make_item() for _ in range(self.randint(0, most))]
        )

    def _literal(self, s: str, p: str, text: str) -> tuple:
        if self.random() < (0.8 if p == LABEL else 0.15):
            return (
                *literal(s, p, text)[:5],
                self.choice([None, VOCABULARY.lang_string]),
                self.choice(LANGUAGES),
            )
        return literal(s, p, text, self.choice(DATATYPES))

    def _triple(self, nodes: list[str]) -> tuple:
        s = self.choice(self.choice([nodes, nodes, nodes, nodes[:1], BLANK_NODES]))
        targets = nodes[:10] * 3 + nodes + BLANK_NODES + DANGLING_URIS
        p, objects = self.choice(
            [
                (
                    self.choice([TYPE, f"{DIRECT}instanceOf"]),
                    CLASSES if self.random() < 0.4 else BLANK_NODES,
                ),
                *[
                    (
                        self.choice(
                            LINK_PREDICATES[2:]
                            if self.random() < 0.6
                            else LINK_PREDICATES
                        ),
                        targets,
                    )
                ]
                * 3,
                *[(self.choice(LITERAL_PREDICATES), None)] * 5,
            ]
        )
        if objects is None and self.random() < 0.9:
            return self._literal(
                s,
                p,
                self.choice(
                    NAMES if p == LABEL and self.random() < 0.7 else LITERAL_VALUES
                ),
            )
        o = self.choice(objects or targets + NULL_SENTINELS)
        return self._literal(s, p, o) if self.random() < 0.12 else link(s, p, o)

    def _same_as(self, nodes: list[str], count: int) -> list[tuple]:
        targets = (
            ENTITIES * 2
            + RESOURCES
            + DANGLING_URIS
            + BLANK_NODES[:1]
            + [f"{ENTITY}new{n}" for n in range(3)] * 3
        )
        factories = [link, link, link, literal]
        return [
            self.choice(factories)(self.choice(nodes), SAME_AS, self.choice(targets))
            for _ in range(count)
        ]

    def _codes(self, nodes: list[str], predicate: str) -> list[tuple]:
        codes = [
            literal(self.choice(nodes), predicate, "X1", self.choice(DATATYPES[:3]))
            for _ in range(6)
        ]
        return codes + [
            link(self.choice(nodes), predicate, code) for code in ("X1", "_:a1")
        ]

    def entity_triples(self) -> list:
        edge_cases = [
            literal(f"{ENTITY}only-marker", LABEL, NULL_SENTINELS[0]),
            link(f"{ENTITY}only-blank", f"{DIRECT}address", BLANK_NODES[0]),
            link(f"{ENTITY}only-link", TYPE, f"{CLASS}Bare"),
            literal(CLASSES[0], LABEL, "Company", lang="en"),
            *(
                literal(f"{ENTITY}twin{n}", LABEL, NAMES[n], lang="en")
                for n in range(2)
            ),
        ]
        triples = (
            self.main
            + edge_cases
            + self._same_as(ENTITIES, 6)
            + self._codes(ENTITIES, f"{DIRECT}registryCode")
        )
        return [(7 * index - 20, *triple) for index, triple in enumerate(triples)]

    def linked_triples(self) -> list:
        triples = [self._triple(RESOURCES) for _ in range(220)] + self._same_as(
            RESOURCES[:10], 30
        )
        triples += [
            link(resource, TYPE, f"{LINKED_ONTOLOGY}Organisation")
            for resource in RESOURCES[::2]
        ]
        triples += (
            self._codes(RESOURCES, f"{LINKED_PROPERTY}registryCode") + self.main[:20]
        )
        return [
            (index, *triple) for index, triple in enumerate(self._repeated(triples))
        ]

    def ontology_triples(self) -> list:
        def make_axioms(
            subjects: list[str], predicate: str, objects: list[str], count: int = 4
        ) -> list[tuple]:
            return [
                (self.choice(subjects), predicate, self.choice(objects))
                for _ in range(count)
            ]

        return self._repeated(
            make_axioms(
                CLASSES, VOCABULARY.sub_class_of, [*CLASSES, f"{CLASS}Thing"], 7
            )
            + make_axioms(
                [*LINK_PREDICATES[:4], TYPE, LABEL],
                VOCABULARY.sub_property_of,
                [*LINK_PREDICATES[:4], TYPE],
                6,
            )
            + make_axioms([*LINK_PREDICATES, TYPE], VOCABULARY.domain, CLASSES)
            + make_axioms(
                [*LINK_PREDICATES, TYPE, LABEL],
                VOCABULARY.range,
                [*CLASSES, f"{XSD}string"],
            )
            + make_axioms(CLASSES, VOCABULARY.disjoint_with, CLASSES)
            + make_axioms(
                LINK_PREDICATES + LITERAL_PREDICATES,
                TYPE,
                [VOCABULARY.functional_property],
            )
            + make_axioms(
                LITERAL_PREDICATES[4:8],
                VOCABULARY.equivalent_property,
                LITERAL_PREDICATES[4:8],
            )
        )

    def uri_prefixes(self) -> list:
        return [
            ("kb", "http://kb.example/"),
            ("item", ENTITY),
            ("ent", ENTITY),
            ("dir", DIRECT),
            ("u", "urn:"),
        ]

    def harvest_sources(self) -> list:
        return [
            (
                source_id,
                self.choice(["entities", "enrichments"]),
                self.choice(["entity_triples", "linked_triples"]),
                "?subject ?predicate ?object",
                self.choice([None, None, 0, -5, 25, 30]),
                self.choice([None, 0, 10, 10, 10]),
                self.choice([None, 0, 7, 31]),
                self.choice(
                    [None, [], [None], [""], ["WDT-statement", None], ["#LABEL", "a.e"]]
                ),
            )
            for source_id in range(16)
        ] + [(99, "entities", "vast", "?s ?p ?o", None, 2**31, 2**33 + 1, None)]

    def _solution(self) -> dict | int | None:
        bindings = solution(self.choice(self.main[:60]))
        edge_case_overrides = [
            {"object": None},
            {
                "object": {
                    "type": "typed-literal",
                    "value": "7",
                    "datatype": f"{XSD}integer",
                }
            },
            {
                "object": {
                    "type": "uri",
                    "value": ENTITIES[0],
                    "xml:lang": "en",
                    "datatype": "x",
                }
            },
            {"object": {"type": "triple", "value": "x"}},
            {"subject": {"type": "uri"}},
            {"predicate": "text"},
            {
                "Subject": {"type": "literal", "value": "extra"},
                "count": 3,
                "list": [{"type": "uri"}],
            },
        ]
        bindings.update(self.choice(edge_case_overrides) if self.random() < 0.3 else {})
        shuffled = dict(self.sample(list(bindings.items()), len(bindings)))
        return shuffled if self.random() < 0.95 else self.choice([{}, None, 3])

    def result_pages(self) -> list:
        responses = []
        for fetch_id in range(130):
            body = sparql_results_json(
                [self._solution() for _ in range(self.choice([0, 3, 10, 12]))]
            )
            compact = json.dumps(
                json.loads(body), ensure_ascii=False, separators=(",", ":")
            )
            malformed = [
                None,
                "",
                "null",
                "<html>Busy</html>",
                body[:-1],
                body[:-3],
                f"{body} oops",
                f"{body}]",
                body * 2,
            ]
            malformed += [
                f"[{body}]",
                f"{body},{body}",
                '{"results": {"bindings": {}}}',
                body.replace('"', "'"),
            ]
            responses.append(
                (
                    fetch_id,
                    self.randrange(18),
                    self.choice([0, 10, 20]),
                    10,
                    START_TIME + timedelta(minutes=10 * self.randrange(18)),
                    self.choice([200] * 8 + [500, None]),
                    self.choice(
                        malformed if self.random() < 0.3 else [body, f" {compact}\r\n"]
                    ),
                )
            )
        return self._repeated(responses)

    def dump_lines(self) -> list:
        return [
            (1, "a.nt", "<http://a> <http://b> <http://c> ."),
            (2, "a.nt", None),
            (3, "a.nt", "<http://a"),
        ]

    def triple_changes(self) -> list:
        new_entities = [f"{ENTITY}new{n}" for n in range(5)]
        triples = (
            self.main[:40]
            + [self._triple(ENTITIES + new_entities) for _ in range(30)]
            + self.main[:1] * 30
        )
        triples += [
            link(s, f"{DIRECT}instanceOf", CLASSES[0])
            for s in new_entities + ENTITIES[:8]
        ]
        triples += [
            link(f"{ENTITY}only-link", TYPE, f"{CLASS}Bare"),
            link(f"{ENTITY}never", LINK_PREDICATES[0], BLANK_NODES[0]),
        ] * 2
        return self._repeated(
            [
                (
                    change_id,
                    START_TIME
                    + timedelta(
                        minutes=15 * self.randrange(40),
                        microseconds=self.choice([0, 0, 1]),
                    ),
                    START_TIME,
                    self.choice(["add", "add", "delete", "delete", "ADD", "touch"]),
                    None,
                    *self.choice(triples),
                )
                for change_id in range(400)
            ]
        )

    def stored_documents(self) -> list:
        def make_feature() -> dict | None:
            values = self._some(lambda: self.choice([*NAMES, "12", "", None]))
            return (
                None
                if self.random() < 0.1
                else {"feature_key": self.choice(FEATURE_KEYS), "vals": values}
            )

        return [
            (
                uri,
                self.choice([*CLASSES[:3], "none", "retired"]),
                self._some(make_feature),
                self.choice([START_TIME, None]),
            )
            for uri in ENTITIES[:25] + DANGLING_URIS + [f"{ENTITY}only-marker"]
        ] + [
            (
                f"{ENTITY}only-link",
                f"{CLASS}Bare",
                [{"feature_key": "old", "vals": [None]}],
                None,
            ),
            (
                f"{ENTITY}twin0",
                "none",
                [{"feature_key": FEATURE_KEYS[0], "vals": [NAMES[0], None]}, None],
                None,
            ),
            (
                f"{ENTITY}twin1",
                "retired",
                [{"feature_key": FEATURE_KEYS[0], "vals": [NAMES[1]]}],
                None,
            ),
        ]

    def stored_schemas(self) -> list:
        def make_field() -> dict | None:
            datatype = self.choice(
                [f"{XSD}integer", f"{XSD}string", VOCABULARY.lang_string, None]
            )
            return (
                None
                if self.random() < 0.1
                else {"feature_key": self.choice(FEATURE_KEYS), "datatype": datatype}
            )

        names = [*CLASSES[1:4], "none", f"{CLASS}Bare", f"{CLASS}Gone"]
        return [(name, self._some(make_field, most=8)) for name in names] + [
            (f"{CLASS}Empty", None)
        ]

    def name_lookups(self) -> list:
        texts = [*NAMES, "works", "ACME acme works", "acme nobody", " ", None]
        return [
            (n, self.choice(texts), self.choice([None, None, CLASSES[0], "none", ""]))
            for n in range(60)
        ]

    def link_reviews(self) -> list:
        return [
            (n, self.choice(RESOURCES), self.choice(ENTITIES), START_TIME, None)
            for n in range(10)
        ]

    def nation(self) -> list:
        return [(0, "A"), (1, None), (None, "nameless")]

    def customer(self) -> list:
        balances = [
            2.675,
            1.005,
            -0.004,
            -0.0,
            -2.5,
            1e7,
            2e23,
            float("nan"),
            float("-inf"),
            None,
        ]
        return [
            (n, f"C{n}", self.choice([0, 7, None]), "", balance)
            for n, balance in enumerate(balances)
        ]

    def orders(self) -> list:
        return [(1, None, 0.125), (2, 1, None)]

    def lineitem(self) -> list:
        return [(1, 1, 3.0, "R"), (1, 1, 3.0, "R"), (1, None, 1.0, "N")]

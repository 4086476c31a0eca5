"""A fake SPARQL endpoint that replaces the HTTP transport in tests."""

import json
import re
import sys
from dataclasses import dataclass
from pathlib import Path

from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FakeEndpoint:
    """Serve ``solutions`` and record every query in ``log``.

    Requests are identified by their offset, or by ``count``. ``flaky`` requests fail once, ``broken`` ones always
    return 503, and ``rejected`` ones return 400. Each response contains at most ``cap`` solutions.
    """

    solutions: list
    log: Path
    flaky: tuple = ()
    broken: tuple = ()
    rejected: tuple = ()
    cap: int | None = None

    @property
    def requests(self) -> list[dict]:
        return (
            [json.loads(line) for line in self.log.read_text().splitlines()]
            if self.log.exists()
            else []
        )

    @property
    def queries(self) -> list[str]:
        return [request["query"] for request in self.requests]

    @property
    def offsets(self) -> list[int]:
        return sorted(
            int(query.split()[-3]) for query in self.queries if "OFFSET" in query
        )

    def __call__(self, endpoint: str, query: str) -> tuple[int | None, str | None]:
        is_first_attempt = query not in self.queries
        task = TaskContext.get()
        log_entry = {
            "endpoint": endpoint,
            "query": query,
            "stage": task.stageId(),
            "task": task.taskAttemptId(),
        }
        with self.log.open("a") as log:
            log.write(json.dumps(log_entry) + "\n")
        page_match = re.search(r"OFFSET (\d+) LIMIT (\d+)$", query)
        request_key = int(page_match[1]) if page_match else "count"
        if request_key in self.broken:
            return 503, "Busy"
        if request_key in self.rejected:
            return 400, "Syntax error"
        count_bindings = [
            {"count": {"type": "literal", "value": str(len(self.solutions))}}
        ]
        bindings = (
            self.solutions[request_key:][: int(page_match[2])][: self.cap]
            if page_match
            else count_bindings
        )
        body = json.dumps({"results": {"bindings": bindings}})
        return 200, (
            body[:-2] if request_key in self.flaky and is_first_attempt else body
        )

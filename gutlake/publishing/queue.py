"""Process a queue of publishing requests submitted by staff."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from gutlake.plans.cohorts import PROD
from gutlake.plans.sample_tables import MeasureColumns
from gutlake.publishing.project import InvalidRequest, Request, publish_request
from gutlake.session import run_concurrently
from gutlake.sinks.tables import Destination
from gutlake.sources.warehouse import Warehouse

REPORT_SCHEMA = (
    "Request int, Status string, Folder string, TableName string, RowCount bigint"
)


def publish_queue(
    warehouse: Warehouse,
    destination: Destination,
    queue: Iterable[tuple[str, str, bool]],
) -> DataFrame:
    """Process ``(project, kind, otu)`` requests and report each one's status and output location.

    Requests for different tables run concurrently; requests for the same table run in queue order.
    Invalid requests are reported as rejected. Read, write and registration errors propagate.
    """
    report_rows, requests_by_table = [], {}
    for request_id, (project, kind, otu) in enumerate(queue, start=1):
        try:
            request = Request([project], kind, otu)
        except InvalidRequest:
            report_rows.append((request_id, "rejected", None, None, None))
        else:
            requests_by_table.setdefault(request.table.lower(), []).append(
                (request_id, request)
            )

    valid_requests = [
        request for requests in requests_by_table.values() for _, request in requests
    ]
    needs_measures = any(
        request.kind == PROD.name and not request.otu for request in valid_requests
    )
    measures = MeasureColumns.discover(warehouse) if needs_measures else None

    def run_request(request_id: int, request: Request) -> tuple:
        row_count = publish_request(warehouse, destination, request, measures).count()
        return request_id, "published", request.folder, request.table, row_count

    def run_sequentially(requests: list[tuple[int, Request]]) -> list[tuple]:
        return [run_request(request_id, request) for request_id, request in requests]

    for results in run_concurrently(
        warehouse.spark, run_sequentially, requests_by_table.values()
    ):
        report_rows += results
    return warehouse.spark.createDataFrame(sorted(report_rows), REPORT_SCHEMA)

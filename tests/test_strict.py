"""Steps that must fail do so by name when asked to; by default they return what they found."""

from __future__ import annotations

from datetime import date, datetime

import pytest


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory) -> str:
    """A small landing zone made up for the test: parcels without an owner, a ragged file, an unsupported type."""
    root = str(tmp_path_factory.mktemp("landing"))

    def table(name: str, rows: list[tuple], schema: str) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")

    feed = lambda name, role: (name, "link", 0, 86400, date(2025, 1, 1), None, True, False, "host", 5432, "db", "UTF8", None, True, ",", "", None, "", "staff", role)
    table("feed_sources", [feed("parcels", "r"), feed("owners", "r")],
          "import_name string, download_link string, interval_months int, interval_seconds bigint, last_update date, description string, automate boolean, "
          "debugmode boolean, target_host string, target_port int, target_database string, source_encoding string, pre_import_steps string, has_headers boolean, "
          "csv_delimiter string, null_value string, licence_link string, license_summary string, maintainer_user string, maintainer_role string")
    table("feed_routes", [("parcels", "registry.parcels", None, None, 1, None), ("owners", "registry.owners", None, None, 1, None)],
          "import_name string, target_table string, routing_key string, routing_key_path string, routing_key_from smallint, routing_key_length smallint")
    column = lambda feed, target, name, kind, lookup=None: (feed, target, name, 1, None, None, name, kind, None, lookup, lookup and "owner_id", None, None, 1)
    table("column_maps", [column("parcels", "registry.parcels", "owner_id", "int4", "registry.owners"), column("owners", "registry.owners", "owner_id", "int4")],
          "import_name string, target_table string, value_path string, value_from smallint, value_length smallint, null_value string, target_column string, "
          "target_type string, rgx_check_name string, lookup_table string, lookup_column string, lookup_filter string, row_filter string, column_order int")
    table("regex_rules", [], "rgx_check_name string, check_expression string, description string, common_data_type string, valid_example string")
    files = {1: ("parcels", ["owner_id", "7", "8", "8"]), 2: ("owners", ["owner_id", "7"]), 3: ("owners", ["owner_id", "x"]), 4: ("owners", ["owner_id", "1,2"])}
    lines = [(10 * i + n, i, name, n, bytearray(t.encode())) for i, (name, text) in files.items() for n, t in enumerate(text, 1)]
    table("raw_lines", lines, "line_id bigint, file_id bigint, import_name string, line_no int, raw binary")
    table("landed_files", [(i, i, name, "uri", datetime(2025, 2, 1), None) for i, (name, _) in files.items()],
          "file_id bigint, task_id bigint, import_name string, file_uri string, landed_at timestamp_ntz, delivered_by string")
    return root


def test_unsupported_types(spark):
    from feedkit.functions.types import require_supported
    from feedkit.spec import ColumnMap

    with pytest.raises(ValueError, match="s.t.shape: polygon"):
        require_supported([ColumnMap("f", "s.t", "id", target_type="int4"), ColumnMap("f", "s.t", "shape", target_type="polygon")])

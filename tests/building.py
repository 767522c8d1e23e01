"""Builders for small test inputs. All offers, companies and places in the tests are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from offerhouse.sources.tables import TABLE_SCHEMAS

POSTAL_HEADER = (
    "code_postal;code_departement;libelle;nom_departement;nom_region;population"
)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def format_timestamp(timestamp: str | datetime) -> str:
    """Format a timestamp like the source API: ISO 8601 with milliseconds and a ``Z`` suffix."""
    timestamp = parse_timestamp(timestamp) if isinstance(timestamp, str) else timestamp
    return timestamp.isoformat(timespec="milliseconds") + "Z"


def offer(
    offer_id: str | None,
    created: str = "2024-01-02 09:00",
    updated: str | None = None,
    postal: str | None = "75001",
    **fields: object,
) -> dict:
    """Build a raw offer record. ``fields`` adds or overrides values by source field name."""
    return {
        "id": offer_id,
        "dateCreation": format_timestamp(created),
        "dateActualisation": format_timestamp(updated or created),
        "lieuTravail": {"codePostal": postal},
        "romeCode": "M1805",
        "typeContrat": "CDI",
    } | fields


def make_skills(*items: str | tuple[str | None, str | None]) -> list[dict]:
    pairs = ((item, item) if isinstance(item, str) else item for item in items)
    return [{"code": code, "libelle": label} for code, label in pairs]


def make_postal_row(
    code: str | None, department: str | None, name: str | None, region: str | None
) -> dict:
    return {
        "code_postal": code,
        "code_departement": department,
        "libelle": name,
        "nom_departement": department and f"Department {department}",
        "nom_region": region,
    }


def make_response_body(*offers: dict) -> str:
    return json.dumps({"resultats": offers})


def make_page(
    page_id: int, text: str | None, run: int = 1, department: str = "01", **fields
) -> dict:
    return {
        "page_id": page_id,
        "run_id": run,
        "departement_recherche": department,
        "range_start": 150 * page_id,
        "landed_at": datetime(2025, 2, 11, tzinfo=UTC),
        "body": text,
    } | fields


def report(run: int, department: str, ok: bool | None = True, minute: int = 0) -> dict:
    finished_at = datetime(2025, 2, 11, 8, minute, tzinfo=UTC)
    return {
        "run_id": run,
        "departement_recherche": department,
        "ok": ok,
        "finished_at": finished_at,
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_raw_offers_df(spark: SparkSession, *offers: dict) -> DataFrame:
    """Build an ``online_offers`` DataFrame, with the search department defaulting to 01."""
    return table(
        spark, "online_offers", ({"departement_recherche": "01"} | o for o in offers)
    )


def write_export(export_dir: Path, **tables: Iterable[dict]) -> str:
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), export_dir / f"{name}.parquet"
        )
    return str(export_dir)


def create_mount_table(spark: SparkSession, links: dict[str, Path]) -> str:
    """Create a ViewFs mount table mapping mount points to local directories, and return its URI."""
    name = f"t{uuid.uuid4().hex}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for mount_point, target_dir in links.items():
        hadoop_conf.set(
            f"fs.viewfs.mounttable.{name}.link.{mount_point}", target_dir.as_uri()
        )
    return f"viewfs://{name}"


class FakeFetcher:
    """Writes a landing directory with 01 and 2A as the expected departments."""

    DEPARTMENTS = ("01", "2A")

    def __init__(self, landing_dir: Path):
        self.folder = landing_dir
        self._files = 0
        self._record(
            "departments", *({"departement_recherche": d} for d in self.DEPARTMENTS)
        )

    def _write(self, subdir: str, prefix: str, text: str) -> None:
        self._files += 1
        path = self.folder / subdir / f"{prefix}-{self._files}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")

    def _record(self, subdir: str, *records: dict) -> None:
        lines = (json.dumps(record, default=datetime.isoformat) for record in records)
        self._write(subdir, "part", "\n".join(lines))

    def run(
        self, run: int, reported: Iterable[str] = DEPARTMENTS, day: str = "2025-02-11"
    ) -> None:
        self._record("runs", {"run_id": run, "started_at": format_timestamp(day)})
        self.report(run, *reported)

    def report(self, run: int, *departments: str) -> None:
        self._record(
            "manifest", *(report(run, department) for department in departments)
        )

    def page(self, run: int, department: str, text: str, range_start: int = 0) -> None:
        partition_dir = f"pages/run_id={run}/departement_recherche={department}"
        self._write(partition_dir, str(range_start), text)

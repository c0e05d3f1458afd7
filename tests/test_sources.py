"""Archive and CSV sources on small files built by the tests (made-up rows)."""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
import pytest

from cartlake.plans.lake import land_raw, raw_path
from cartlake.schemas import EXPORTS

PRODUCTS_CSV = ('product_id,product_name,aisle_id,department_id\n'
                '1,"Pan 9"" round, tin",3,4\n'
                '2,,NA,5\n'
                '3,NA,,\n'
                '4,"two\nlines",1,1\n'
                '5, spaced ,2,2\n')


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def make_archive(tmp_path, tables: dict[str, str], extra: bool = True) -> str:
    inner = {f"{stem}.csv.zip": _zip({f"{stem}.csv": text.encode()})
             for stem, text in tables.items()}
    if extra:
        inner["notes.csv.zip"] = _zip({"notes.csv": b"x\n1\n"})
    path = tmp_path / "exports.zip"
    path.write_bytes(_zip(inner))
    return str(path)


def all_tables() -> dict[str, str]:
    header = {stem: ",".join(f.name for f in schema) for stem, (_, schema) in EXPORTS.items()}
    tables = {stem: header[stem] + "\n" for stem in EXPORTS}
    tables["products"] = PRODUCTS_CSV
    tables["aisles"] = "aisle_id,aisle\n1,fruit\n2,Milk \n"
    return tables


@pytest.mark.parametrize("fault", ["missing member", "wrong header"])
def test_refused_archive_leaves_the_lake_unchanged(spark, tmp_path, fault):
    lake = str(tmp_path / "lake")
    before = sorted(tuple(r) for r in land_raw(
        spark, make_archive(tmp_path, all_tables()), lake).collect())
    assert ("products", 5) in before
    tables = all_tables() | {"aisles": "aisle_id,aisle\n"}
    if fault == "missing member":
        del tables["departments"]
    else:
        tables["departments"] = "foo,bar\n"
    with pytest.raises(Exception, match="departments"):
        land_raw(spark, make_archive(tmp_path, tables), lake)
    assert spark.read.parquet(raw_path(lake, "aisles")).count() == 2

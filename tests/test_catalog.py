import json

import pytest

from munipanel.plans import features
from munipanel.plans.source_quality import build_inventory
from munipanel.sources.catalog import Catalog, CatalogError
from tests.compare import assert_rows_equal
from tests.samples import EXAMPLE_FEATURES


def write_catalog_file(directory, content) -> str:
    path = directory / "catalog.json"
    path.write_text(json.dumps(content))
    return str(path)


def test_catalog_supports_table_and_file_entries(spark, tmp_path, caplog):
    spark.range(0).createOrReplaceTempView("nobody")
    (tmp_path / "gini.csv").write_text("id_uf,ano\n04,2021\n")
    gini_entry = {"path": "gini.csv", "format": "csv", "options": {"header": "true"}}
    content = {
        "pib": {"gini": gini_entry},
        "populacao": {"populacao": {"table": "nobody"}},
    }
    catalog = Catalog(spark, write_catalog_file(tmp_path, content))

    assert_rows_equal(catalog.read("gini"), [("04", "2021")])
    assert_rows_equal(
        build_inventory(catalog, "pib"), [("pib", "gini", 1, 2, 2, False)]
    )
    assert "empty" not in caplog.text
    assert_rows_equal(
        build_inventory(catalog, "populacao"),
        [("populacao", "populacao", 0, 1, 0, True)],
    )
    assert "source populacao is empty" in caplog.text


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_feature_table_is_identical_across_source_formats(
    spark, worked, tmp_path, file_format
):
    for name, df in worked.items():
        df.write.save(f"{tmp_path}/{name}", file_format)
    entries = {
        name: {"path": name, "format": file_format, "schema": df.schema.toDDL()}
        for name, df in worked.items()
    }
    sources = Catalog(spark, write_catalog_file(tmp_path, {"all": entries})).read_all(
        *worked
    )
    assert_rows_equal(features.build(sources), EXAMPLE_FEATURES)


def test_missing_catalog_category_or_source_raises(spark, tmp_path):
    with pytest.raises(CatalogError, match="no catalog"):
        Catalog(spark, f"{tmp_path}/absent.json")
    with pytest.raises(CatalogError, match="no category"):
        Catalog(spark, str(tmp_path)).names("weather")
    with pytest.raises(CatalogError, match="no source"):
        Catalog(spark, str(tmp_path)).read_all("rainfall")


@pytest.mark.parametrize(
    "content",
    [
        {"a": {"x": {}}},
        {"a": {"x": {"path": "x", "colour": "red"}}},
        {"a": {"x": {"path": "x", "table": "x"}}},
        {"a": {"x": {"path": "x"}}, "b": {"x": {"path": "y"}}},
    ],
)
def test_malformed_catalog_raises(spark, tmp_path, content):
    with pytest.raises(CatalogError):
        Catalog(spark, write_catalog_file(tmp_path, content))

"""The library stands alone, and its cluster settings are consistent."""

import ast
import pathlib
import sys

from mandatelens.session import RECOMMENDED_CONF, cluster_settings

LIBRARY = pathlib.Path(__file__).resolve().parent.parent / "mandatelens"


def test_library_imports_only_itself_and_public_packages():
    allowed = {"pyspark", "mandatelens"} | sys.stdlib_module_names
    for path in LIBRARY.rglob("*.py"):
        if path.parent.name == "llm":  # has further packages, and a test of its own
            continue
        for node in ast.walk(ast.parse(path.read_text())):
            if isinstance(node, ast.Import):
                roots = {a.name.split(".")[0] for a in node.names}
            elif isinstance(node, ast.ImportFrom) and node.level == 0:
                roots = {node.module.split(".")[0]}
            else:
                continue
            assert roots <= allowed, (path.name, roots)


def test_cluster_settings_scale_with_cores():
    small, large = cluster_settings(8), cluster_settings(8000)
    assert int(large["spark.sql.shuffle.partitions"]) == 24000
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    for key, value in RECOMMENDED_CONF.items():
        assert large[key] == value

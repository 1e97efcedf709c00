"""The corpus part imports only the library and public packages."""

import ast
import pathlib
import sys

import mandatelens.llm

PUBLIC = {"ahocorasick", "numpy", "pyarrow", "pyspark", "regex", "tokenizers", "xxhash"}


def test_corpus_part_imports_only_the_library_and_public_packages():
    for path in pathlib.Path(mandatelens.llm.__file__).parent.glob("*.py"):
        for node in ast.walk(ast.parse(path.read_text())):
            if isinstance(node, ast.Import):
                roots = {a.name.split(".")[0] for a in node.names}
            elif isinstance(node, ast.ImportFrom) and node.level == 0:
                roots = {node.module.split(".")[0]}
            else:
                continue
            assert roots <= PUBLIC | sys.stdlib_module_names, (path.name, roots)

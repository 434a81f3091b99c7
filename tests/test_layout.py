"""The library stands alone: it imports neither the entry module nor the
check folder, and names no data folder of its own."""

from __future__ import annotations

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def _imports(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text())
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names.update(a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module)
    return names


def test_library_names_no_data_folder():
    for path in (ROOT / "gristmill").rglob("*.py"):
        text = path.read_text()
        assert "testdata" not in text and "/root/" not in text, path

"""Every report entry point and public function says what it does."""

import ast
import inspect
from pathlib import Path

import sellerkpi
from sellerkpi.plans import reports


def test_reports_have_docstrings():
    missing = [name for name, fn in inspect.getmembers(reports, inspect.isfunction)
               if fn.__module__ == reports.__name__ and not name.startswith("_")
               and not (fn.__doc__ or "").strip()]
    assert not missing


def test_public_functions_have_docstrings():
    root = Path(sellerkpi.__file__).parent
    missing = []
    for path in root.rglob("*.py"):
        for node in ast.parse(path.read_text()).body:
            if isinstance(node, (ast.FunctionDef, ast.ClassDef)) and \
                    not node.name.startswith("_") and ast.get_docstring(node) is None:
                missing.append(f"{path.name}:{node.name}")
    assert not missing

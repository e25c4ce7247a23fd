"""Every module of the package imports without a running Spark session."""

from __future__ import annotations

import subprocess
import sys

from conftest import ROOT

SCRIPT = """
import importlib, pkgutil, shoplens
for m in pkgutil.walk_packages(shoplens.__path__, "shoplens."):
    importlib.import_module(m.name)
from pyspark import SparkContext
assert SparkContext._active_spark_context is None
print("ok")
"""


def test_modules_import_without_a_session():
    out = subprocess.run([sys.executable, "-c", SCRIPT], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr
    assert out.stdout.strip() == "ok"

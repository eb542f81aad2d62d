"""Every module imports without an active Spark session."""

import importlib
import pkgutil
import subprocess
import sys

import tweetscope


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(tweetscope.__path__, "tweetscope.")]
    code = "import importlib\nfor n in %r:\n    importlib.import_module(n)\n" % names
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr
    assert importlib.import_module("tweetscope.catalog")

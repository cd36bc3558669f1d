"""Python workers of the test session find the library from any folder."""

from __future__ import annotations

import os

import batchlens

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(batchlens.__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

"""Catalogue tables beyond the analysis set: ingest report files written here, then read
windows from the store.  Values are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from wattlake.sources.tables import CATALOGUE


def report(header: list[str], rows: list[list[str]]) -> str:
    lines = ["C,TEST,REPORT", "I,X,Y,1," + ",".join(header)]
    lines += ["D,X,Y,1," + ",".join(r) for r in rows]
    lines.append(f"C,\"END OF REPORT\",{len(lines) + 1}")
    return "\n".join(lines) + "\n"


def write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name + ".CSV"), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_every_table_key_is_declared():
    for sp in CATALOGUE.values():
        assert set(sp.key) <= set(sp.schema.names), sp.name

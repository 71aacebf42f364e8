"""Catalog tables, listings and names of landed files."""

import os

from ingestflow.sources.files import resource_list, resource_path


def _write(path, lines, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def test_resource_names_and_paths():
    assert resource_list(" patients, encounters ,,claims ") == ["patients", "encounters", "claims"]
    assert resource_path("/root/", "patients", "") == "/root/patients"
    assert resource_path("/root", "patients", "/csv/") == "/root/csv/patients"

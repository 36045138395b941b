"""Clinical records from XML files.

Each file holds ``patient`` elements under any namespace; each patient gives
one record whose fields are the text of the first descendant with the field's
local name (namespaces ignored), in document order.  Absent fields are NULL,
empty ones ''.  Files that are empty or not well-formed give no records and are
reported as rejected instead of failing the job.

Parsing a document is per-file work; it runs in an Arrow pass over the rows of
the file listing, so files are parsed in parallel on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The twenty fields of a patient record, by local element name.
RECORD_FIELDS = (
    "patient_id", "gender", "age_at_diagnosis", "tumor_stage", "er_status", "pr_status",
    "her2_status", "vital_status", "days_to_last_followup", "neoadjuvant", "histologic_type",
    "nodes_examined", "menopause_status", "margin_status", "procedure", "radiation",
    "chemotherapy", "prescribed_dose", "drug_name", "therapy_ongoing",
)


def _local(tag) -> str:
    if not isinstance(tag, str):
        return ""
    return tag.rsplit("}", 1)[-1].rsplit(":", 1)[-1]


def _parse(fields: Sequence[str], record_tag: str):
    def run(batches):
        import xml.etree.ElementTree as ET

        for rb in batches:
            paths = rb.column("file_path").to_pylist()
            bodies = rb.column("body").to_pylist()
            out = {name: [] for name in ("file_path", "record", *fields, "rejected", "reason")}
            for path, body in zip(paths, bodies):
                try:
                    root = ET.fromstring(body or "")
                except ET.ParseError as err:
                    out["file_path"].append(path)
                    out["record"].append(None)
                    for f in fields:
                        out[f].append(None)
                    out["rejected"].append(True)
                    out["reason"].append(str(err))
                    continue
                k = 0
                for el in root.iter():
                    if _local(el.tag) != record_tag:
                        continue
                    k += 1
                    found: dict[str, str] = {}
                    for d in el.iter():
                        if d is el:
                            continue
                        name = _local(d.tag)
                        if name in fields and name not in found:
                            found[name] = d.text if d.text is not None else ""
                    out["file_path"].append(path)
                    out["record"].append(k)
                    for f in fields:
                        out[f].append(found.get(f))
                    out["rejected"].append(False)
                    out["reason"].append(None)
            yield pa.RecordBatch.from_pydict(
                out, schema=pa.schema([("file_path", pa.string()), ("record", pa.int32())]
                                      + [(f, pa.string()) for f in fields]
                                      + [("rejected", pa.bool_()), ("reason", pa.string())]))

    return run


def parse_records(files: DataFrame, fields: Sequence[str] = RECORD_FIELDS,
                  record_tag: str = "patient") -> DataFrame:
    """Records and rejected files from (file_path, body) rows.

    Returns file_path, record, the fields, rejected and reason; rejected rows
    carry only the path and the parser's message.
    """
    schema = T.StructType([T.StructField("file_path", T.StringType()),
                           T.StructField("record", T.IntegerType())]
                          + [T.StructField(f, T.StringType()) for f in fields]
                          + [T.StructField("rejected", T.BooleanType()),
                             T.StructField("reason", T.StringType())])
    return files.select("file_path", "body").mapInArrow(_parse(list(fields), record_tag), schema)

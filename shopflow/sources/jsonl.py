"""JSON Lines payments.

Raw lines arrive as a table of ``(line_no, line)``: the position in the file
and its text.  Parsing keeps the position, so every output row and every
rejected line can be traced back to its source line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.json_objects import one_object
from shopflow.functions.once import with_once

# Every field is read as text: a JSON number arrives as its text, and a quoted
# number is accepted for the amount as well.
_PAYMENT_TEXT = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_payment_lines(lines: DataFrame, line_no: str = "line_no", line: str = "line",
                        materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse JSON Lines payments into ``(rows, rejects)``.

    ``rows``: one row per line holding exactly one JSON object, with
    ``line_no, transaction_id, amount, payment_method, location``.  Fields are
    looked up by name; missing fields and JSON null are null; extra fields are
    ignored.  ``amount`` is the JSON number or the number a quoted string
    spells, else null.  Text is kept exactly.

    ``rejects``: ``line_no, line`` of every line that is empty, truncated or
    anything but one JSON object.  Both outputs come from the same projection,
    so a caller that uses both should persist or write ``rows`` first.
    """
    named = lines.select(F.col(line_no).alias("line_no"), F.col(line).alias("line"))
    parsed = with_once(named, "j", one_object(F.col("line"), _PAYMENT_TEXT))
    ok = F.col("j").isNotNull()
    amount_text = F.col("j.amount")
    fields = parsed.select(
        "line_no",
        ok.alias("ok"),
        F.col("j.transaction_id").alias("transaction_id"),
        F.when(amount_text.rlike(_NUMBER), amount_text.try_cast("double")).alias("amount"),
        F.col("j.payment_method").alias("payment_method"),
        F.col("j.location").alias("location"),
        F.when(~ok, F.col("line")).alias("rejected_line"),
    )
    if materialize:
        fields = fields.checkpoint()
    rows = fields.where("ok").select("line_no", "transaction_id", "amount", "payment_method", "location")
    rejects = fields.where(~F.col("ok")).select("line_no", F.col("rejected_line").alias("line"))
    return rows, rejects

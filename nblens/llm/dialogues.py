"""Chat formatting: one training view of a dialogue for each of its participants.

In a participant's view their own turns are those of the assistant, which the model learns; the
other participants' turns come from users who go by their names, and system turns stay as they
are.  A view is a row per turn in turn order, never one long text, so a conversation may be of
any length; joining the ``text`` of its rows gives the rendered dialogue.

Turns begin with ``<|role|>`` and end with ``<|end|>``.  So that nobody can write a turn for someone
else, ``<|`` and ``|>`` in texts and names get a backslash in between (as does a backslash after
``<`` or ``|``, so that the original can be read back).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nblens.sources.store import stored

SYSTEM = "system"


def escaped(text: Column) -> Column:
    """A text in which no turn can begin or end."""
    return F.regexp_replace(text, F.lit(r"<(?=[\\|])|\|(?=[\\>])"), F.lit(r"$0\\"))


def perspectives(turns: DataFrame) -> DataFrame:
    """Every dialogue of ``turns`` (``conv_id, turn, role, text``) as each participant sees it.

    Returns ``conv_id, perspective, turn, role, name, text, learn_from, learn_to``: characters
    ``learn_from`` to ``learn_to`` of the rendered text are learnt, none when both are equal.
    Turns without a role come from a user without a name and give no view of their own; a null
    text is an empty turn; turns without a ``conv_id`` belong together.  Rows that repeat a turn
    stay repeated.  A dialogue in which only the system speaks has no view.
    """
    speaks = F.col("role").isNotNull() & (F.lower("role") != SYSTEM)
    people = stored(turns.where(speaks).select(F.col("conv_id").alias("of"), F.col("role").alias("perspective"))
                    .distinct(), "participants")
    rows = (turns.select("conv_id", "turn", F.col("role").alias("speaker"), escaped(F.coalesce("text", F.lit(""))).alias("said"))
            .join(people, F.col("conv_id").eqNullSafe(F.col("of"))))
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    role = (F.when(own, "assistant").when(F.lower("speaker") == SYSTEM, SYSTEM).otherwise("user"))
    name = F.when(role == "user", F.col("speaker"))
    head = F.concat(F.lit("<|"), role, F.coalesce(F.concat(F.lit(" name="), escaped(name)), F.lit("")), F.lit("|>\n"))
    end = F.lit("<|end|>\n")
    rows = rows.withColumns({"role": role, "name": name, "head": head, "own": own})
    learn_from = F.length("head")
    # The assistant also learns to end its turn.
    learn_to = learn_from + F.when(F.col("own"), F.length("said") + F.length(F.lit("<|end|>"))).otherwise(0)
    return rows.select("conv_id", "perspective", "turn", "role", "name", F.concat("head", "said", end).alias("text"),
                       learn_from.alias("learn_from"), learn_to.alias("learn_to"))

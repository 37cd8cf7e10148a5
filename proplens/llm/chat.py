"""Training dialogues from every participant's point of view.

A conversation between several people teaches a model each of their parts: once for
every participant, the dialogue is rendered with that speaker as the assistant and the
others as named users.  Only what the assistant says is trained on.  Everything is
built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
PART = 64  # turn numbers that are rendered into one row, so that no conversation is too long for a task

_RENDER = """
aggregate(
  turns,
  struct('' as text, cast(array() as array<struct<start: int, end: int>>) as trained),
  (done, t) -> transform(
    array(concat(done.text, '<|', case when t.role = speaker then 'assistant' when t.role = system then 'system' else concat('user:', t.role) end, '|>\\n')),
    head -> struct(
      concat(head, t.text, '<|end|>\\n') as text,
      if(t.role = speaker, concat(done.trained, array(struct(length(head) as start, length(head) + length(t.text) + 7 as end))), done.trained) as trained
    )
  )[0]
)
"""


def perspectives(turns: DataFrame, system: str = SYSTEM) -> DataFrame:
    """One row per conversation, speaker and part: text and trained.

    ``turns`` has conv_id, turn, role (the speaker's name) and text.  ``trained`` lists
    the spans of ``text``, in characters, that the loss should count: what the speaker
    says, each with its end mark.  Turns of the role ``system`` are instructions: every
    rendering has them and none speaks for them.  A long conversation comes in parts of
    ``PART`` turn numbers, which joined in order are the whole.

    Turns with equal numbers are ordered by role and text, and exact repeats count once.
    Null numbers come first.  A null or empty role is the speaker "unknown", a null text
    is empty.  Rows with a null conv_id are one conversation.  A conversation that has
    only instructions gives no row; other columns are ignored.
    """
    named = F.when(F.length(F.trim(F.col("role"))) > 0, F.col("role")).otherwise("unknown")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), named.alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    rows = rows.withColumn("part", F.coalesce(F.floor(F.col("turn") / PART), F.lit(-1)))
    speakers = rows.where(F.col("role") != system).select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker")).distinct()
    parts = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    both = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv"))).withColumn("system", F.lit(system))
    return both.withColumn("done", F.expr(_RENDER)).select("conv_id", "speaker", "part", F.size("turns").alias("n_turns"), "done.text", "done.trained")

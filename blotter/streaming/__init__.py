"""Structured Streaming jobs over the incident topic.

Stateful per-key logic (trailing windows, cooldowns, counters) runs in
``applyInPandasWithState``: Spark shuffles records by district, and each key's state holds only
what the rule needs (recent times inside the window, the last alert time, a counter). State and
source offsets are checkpointed under the shared folder, so a stopped job resumes where it left
off, and every sink is written per micro-batch id so a replayed batch replaces its own output.
"""

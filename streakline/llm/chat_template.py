"""Chat templates that define turn delimiters and escape control strings in message content."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    r"""A turn format consisting of ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Any ``controls`` in a role or text are escaped with a backslash after their first character, so
    ``</s>`` becomes ``<\/s>``. Already escaped control strings get one more backslash, which makes
    escaping reversible. All other text, including backslashes, is left unchanged.
    """

    turn_start: str = "<s>[INST]"
    text_start: str = "[/INST]"
    turn_end: str = "</s>"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        delimiters = (self.turn_start, self.text_start, self.turn_end)
        if not all(delimiter.startswith(self.controls) for delimiter in delimiters):
            raise ValueError("every mark must start with a control string")
        reserved_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or reserved_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs a first character that none has further on"
            )

    def escape(self, text: Column) -> Column:
        """The text with its control strings made harmless."""
        return F.regexp_replace(text, self._openers, r"$0\\")

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` to restore the original text."""
        return re.sub(rf"({self._openers})\\", r"\1", text)

    def read_turns(self, formatted_text: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in formatted_text.split(self.turn_end)[:-1]
        )
        role_text_pairs = (turn.split(self.text_start) for turn in turns)
        return [
            (self.unescape(role), self.unescape(text)) for role, text in role_text_pairs
        ]

    @property
    def _openers(self) -> str:
        """Matches, in Java and Python, the first character of a control string or its escape."""
        return "|".join(
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
        )

"""Column expressions shared by the operators: money, time windows, text, JSON."""

from eventide.functions.money import amount_or_zero, cents
from eventide.functions.text import java_text, text_or_null
from eventide.functions.timewin import window_start

__all__ = ["amount_or_zero", "cents", "java_text", "text_or_null", "window_start"]

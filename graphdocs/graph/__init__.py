"""Iterative algorithms over edge lists with the columns ``src`` and ``dst``."""

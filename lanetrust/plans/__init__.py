"""Compose operators into lazy query plans and jobs that write their results."""

"""Audited batch jobs: each reads its inputs, applies a plan, writes tables and records its run.

Jobs are idempotent: rerunning one, even after an interruption, never loses or duplicates rows.
"""

"""Runnable jobs: each takes a session and the folder of the gym tables.

A job reads the tables it needs with their declared schemas, builds one
DataFrame plan and, where the job's purpose is to publish or change data,
writes its outputs under the session's checkpoint folder.
"""

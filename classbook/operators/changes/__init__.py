"""Batch table changes.

A change takes the current tables and a batch of requests of one route and
returns the new tables plus one outcome per request (request_id, status,
new_id). Status is ok, invalid, not_found or duplicate. A rejected request
changes nothing; of several accepted requests for one key the latest wins;
inputs are never modified, so callers write the new tables to a new place.
"""

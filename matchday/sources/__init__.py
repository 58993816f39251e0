"""Readers and writers: landed responses, the request plan and stored datasets."""

"""Streaming jobs that maintain tables from feeds of dump files, page edits and crawled links.

Input can arrive arbitrarily late, so no job sets a watermark or drops late rows.
"""

"""Readers and writers: input tables, text lines, VCF, call files, reports, exports."""

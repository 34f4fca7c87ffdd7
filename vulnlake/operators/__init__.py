"""Relational operators over the catalogue, one plain function per job step."""

"""Parsers and serializers for the four text formats, from summary documents to stored lines."""

"""Operators that turn crawled text into training data for language models. See README.md in this directory."""

"""Readers for the raw tables and text files the jobs start from."""

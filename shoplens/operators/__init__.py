"""Analyses: funnel, marketing, sales, retention and bounded-error approximations."""

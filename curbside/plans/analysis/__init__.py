"""Analyses that compare trips with each other."""

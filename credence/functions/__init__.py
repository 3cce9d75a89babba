"""Column expressions shared by batch and streaming jobs."""

from credence.functions.columns import *

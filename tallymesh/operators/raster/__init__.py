"""Rasterization, visibility and overlap detection for 2D triangles."""

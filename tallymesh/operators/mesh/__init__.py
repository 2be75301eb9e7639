"""Operators on triangle meshes defined by vertex ids. Triangles that share a side are adjacent."""

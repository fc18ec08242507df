"""End-to-end jobs between files and ready-made queries over table folders."""

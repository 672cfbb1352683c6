"""Entry point for ``python -m quillmesh`` and ``spark-submit``."""

from quillmesh.cli import main

if __name__ == "__main__":
    main()

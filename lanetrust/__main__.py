from lanetrust.cli import main

raise SystemExit(main())

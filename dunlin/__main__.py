from dunlin.cli import main

raise SystemExit(main())

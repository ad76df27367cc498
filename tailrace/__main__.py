from tailrace.cli import main

raise SystemExit(main())
